"""Deciding which documents to keep by counted rules and by likeness to trusted text.

A document fails the base rules if it has fewer than 50 words, or if over half of its words lie in
three-word windows that it repeats. The others are judged by hashed n-grams: the counts of single
tokens and token pairs over all trusted documents, and over the whole corpus, give two multinomial
distributions. A document's score is the mean logarithm of their ratio over its n-grams, so length
doesn't matter, and it is kept if the score reaches a fixed threshold.

Everything is built-in Spark SQL. Counting combines before the shuffle, and the ratios are one
array of fixed size, so no step depends on a hot source or key. Both sides count every document
they have. Texts meet the trusted ids in one hash join, which neither sorts texts nor sends ids to all tasks.

Null texts count as empty: no words, so the base rules fail. Repeated rows are judged alike. With
no trusted documents, all scores are 0 and the base rules alone decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, and runs of other characters, are the tokens that n-grams are made of.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
#: Hash buckets for n-grams; the ratios are an array of this size.
BUCKETS = 1 << 16
#: Documents whose mean log-ratio is lower go.
LEAST_SCORE = -0.1


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def rule_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counted = docs.withColumns({
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "_lines": lines,
        "_words": F.filter(F.split(text, SPACES), lambda word: word != ""),
    })
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"),
    })
    # most texts repeat no window, and sorting is the dear part
    listed = "sort_array(transform(_hashes, (h, i) -> struct(h, i as at)))"
    counted = counted.withColumn("_windows", F.expr(f"if(size(array_distinct(_hashes)) < size(_hashes), {listed}, array())"))
    repeated = "filter(_windows, (x, k) -> x.h = get(_windows, k - 1).h or x.h = get(_windows, k + 1).h)"
    counted = counted.withColumn("_at", F.expr(f"sort_array(transform({repeated}, x -> x.at))"))
    # a window covers three words, or as many as lie after the window before it
    covered = "aggregate(_at, struct(0L as n, -3 as last), (s, at) -> struct(s.n + least(3, at - s.last) as n, at as last), s -> s.n)"
    counted = counted.withColumn("n_repeat_words", F.expr(covered))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("_lines", "_words", "_hashes", "_windows", "_at")


def with_ngram_buckets(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """docs with the hash buckets of all tokens and token pairs of a text.

    The tokens are a column of their own for a while, so that Spark finds them once, not once for
    each use.
    """
    listed = docs.withColumn("_tokens", F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKENS), 0))
    pairs = F.zip_with(F.expr("slice(_tokens, 1, greatest(size(_tokens) - 1, 0))"), F.slice("_tokens", 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    single = F.transform("_tokens", lambda a: F.xxhash64(a))
    buckets = F.transform(F.concat(single, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    return listed.withColumn(name, buckets).drop("_tokens")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row with `ratios`: per bucket, log(share in trusted documents / share in all of docs)."""
    known = trusted.select(F.col(id_column).alias("_id")).distinct().withColumn("_trusted", F.lit(1))
    marked = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(known.hint("shuffle_hash"), "_id", "left")
    # the outer form spares the filter on empty lists, for which Spark would list all n-grams twice
    counts = with_ngram_buckets(marked, F.col("_text"), "_buckets").select("_trusted", F.explode_outer("_buckets").alias("bucket"))
    counts = counts.where("bucket is not null").groupBy("bucket").agg(F.count("_trusted").alias("t"), F.count("*").alias("n"))
    every = counts.sparkSession.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("t"), F.lit(0).alias("n"))
    counts = counts.unionByName(every).groupBy("bucket").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    listed = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "t", "n"))).alias("c"), F.sum("t").alias("ts"), F.sum("n").alias("ns"))
    share = lambda x, total: (x + F.lit(1)) / (total + F.lit(BUCKETS))
    ratio = lambda x: F.log(share(x["t"], F.col("ts")) / share(x["n"], F.col("ns"))).cast("float")
    return listed.select(F.when(F.col("ts") > 0, F.transform("c", ratio)).otherwise(F.transform("c", lambda _: F.lit(0).cast("float"))).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs with the rules' counts, `ratio_score` and `kept`."""
    ratios = log_ratios(docs, trusted, id_column, text_column)
    scored = with_ngram_buckets(rule_counts(docs, text_column), F.col(text_column), "_buckets").withColumn("_ratios", ratios.scalar())
    total = F.expr("aggregate(_buckets, 0D, (s, b) -> s + _ratios[b])")
    scored = scored.withColumn("ratio_score", total / F.greatest(F.size("_buckets"), F.lit(1)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("ratio_score") >= least_score)).drop("_buckets", "_ratios")


def document_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of each document; documents labelled as good are the trusted ones."""
    judged = judge(docs.select("doc_id", "text"), labels.where("quality = 1"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio_score")
