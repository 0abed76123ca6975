"""Finding personal data by fixed formats and by contexts learned from what the formats find.

Four kinds have a fixed format: e-mail addresses, IP addresses, card numbers and phone numbers.
Their matches are seeds. Each seed stands in a context, the two words before it or the two after
it, and a context that surrounds seeds is a pattern for its kind. Other words that hold digits are
instances to judge, and so are runs of neighbouring groups of digits such as "0171 234 5678". In
rounds, until one finds nothing new, Spark scores the graph of patterns and instances: a pattern's
confidence is the share of its different instances that are known to be of the kind, and an
instance joins the known ones once patterns of high confidence surround it. So "customer id NNN",
written where card numbers usually are, is found although no format describes it.
A value found in one place is found everywhere, but for those of fewer than 5 characters: they count
only in their context.

Texts are scanned once, in place. Only digit-bearing words and their contexts are shuffled, after
equal ones are combined, so copies and common contexts weigh little.

Null and empty texts have no spans. Repeated rows get the same spans each. Where formats overlap,
every kind's span is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.memory import released_after
from trialguard.llm.stored import stored, text_key

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
#: A pattern counts from so many different known instances and such a share of all its instances.
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.9

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")
SPACE = re.compile(r"\s")
#: Two or more groups of digits with single spaces between them.
GROUP = r"\(?[0-9][0-9()/.-]*+(?![^\s\"'\]}>,;:!?])"
RUN = re.compile(rf"(?<![^\s\"'(\[{{<:=#]){GROUP}(?:[\x20\xa0]{GROUP})++")
#: Values with fewer characters, spaces aside, are told apart by their context.
SHORT = 5
#: Characters before and after an instance in which its context's words are looked for.
AROUND = 80

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
INSTANCE = "struct<start:int,end:int,value:string,kind:string,before:string,after:string>"


def passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: from each at sign to the left as far as the local part goes."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def formatted_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's rank, end, kind) of all matches of the fixed formats, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := NO_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NO_DIGITS.sub("", m[0])) <= 15]
    return [(a, k, b, KINDS[k]) for a, k, b in sorted(found)]


def _context(text: str, start: int, end: int) -> tuple[str, str]:
    """The two words before and the two after a span, in lower case, digits written as 0."""
    before = text[max(0, start - AROUND) : start].lower().split()[-2:]
    after = text[end : end + AROUND].lower().split()[:2]
    return DIGIT.sub("0", " ".join(before)), DIGIT.sub("0", " ".join(after))


def _instance(text: str, start: int, end: int, first: int, last: int) -> tuple:
    """An instance without a kind, in the words from first to last. Short values include their context."""
    value, around = text[start:end], _context(text, first, last)
    return start, end, value if len("".join(value.split())) >= SHORT else "\n".join((value, *around)), None, *around


def digit_runs(text: str) -> Iterator[tuple[int, int]]:
    """Spans of neighbouring groups of digits, without final marks and brackets that have no partner."""
    for m in RUN.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("(/.-"))
        start += text[start] == "(" and text.find(")", start, end - 1) < 0
        end -= text[end - 1] == ")" and text.count(")", start, end) > text.count("(", start, end)
        yield start, end


def instances(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple]:
    """(start, end, value, kind, before, after) of the spans, of other words with digits and of digit runs.

    The kind of the latter two is null. A word ends at white space; outer punctuation is left out.
    Short words in a run are judged as part of it, longer ones also alone.
    """
    found = [(a, b, text[a:b], kind, *_context(text, a, b)) for a, _, b, kind in spans]
    taken, n, at = sorted((a, b) for a, _, b, _ in spans), 0, 0
    runs, k = list(digit_runs(text)) if DIGIT.search(text) else [], 0
    runs = [(a, b) for a, b in runs if not any(x < b and a < y for x, y in taken)] if taken else runs
    for start, end in runs:
        first, space = start, SPACE.search(text, end)
        while first > 0 and not text[first - 1].isspace():
            first -= 1
        found.append(_instance(text, start, end, first, space.start() if space else len(text)))
    while digit := DIGIT.search(text, at):
        start = digit.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, digit.end())
        at = space.start() if space else len(text)
        while n < len(taken) and taken[n][1] <= start:
            n += 1
        while k < len(runs) and runs[k][1] <= start:
            k += 1
        word = text[start:at]
        left = len(word) - len(word.lstrip("\"'([{<.,;:!?=*#&%$"))
        right = len(word.rstrip("\"')]}>.,;:!?=*#&%$"))
        in_run = k < len(runs) and runs[k][0] < at
        if (right - left >= SHORT or not in_run) and not (n < len(taken) and taken[n][0] < at):
            found.append(_instance(text, start + left, start + right, start, at))
    return found


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, a number `row`, its formatted `spans` and all `instances` with contexts."""
    rows = docs.select(F.col(id_column), F.monotonically_increasing_id().alias("row"), F.col(text_column).cast("string").alias("_text"))
    schema = rows.select(id_column, "row", F.lit(None).cast(f"array<{SPAN}>").alias("spans"), F.lit(None).cast(f"array<{INSTANCE}>").alias("instances")).schema
    span = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    instance = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), *((c, pa.string()) for c in ("value", "kind", "before", "after"))]))

    def structs(lists: list[list[tuple]], kind: pa.DataType) -> pa.Array:
        names = [f.name for f in kind.value_type]
        return pa.array([[dict(zip(names, x)) for x in some] for some in lists], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(2)]
            spans = [formatted_spans(t) for t in texts]
            around = [instances(t, s) for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], structs(spans, span), structs(around, instance)], schema.names)

    return rows.mapInArrow(released_after(run), schema)


def learn(found: DataFrame, least_seeds: int = LEAST_SEEDS, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Values that no format describes but trusted contexts surround: `value` and `kind`.

    found has one row per instance, as `scan` gives them. Known values stay known; a value that
    contexts of several kinds surround goes to the most confident one.
    """
    sides = F.explode(F.array(F.concat(F.col("before"), F.lit(" _")), F.concat(F.lit("_ "), F.col("after"))))
    edges = found.select("value", "kind", sides.alias("pattern")).where(F.col("pattern").rlike(r"\S \S+ _$|^_ \S+ \S")).distinct()
    edges = stored(edges, "contexts")
    seeds = edges.where("kind is not null").groupBy("value").agg(F.min("kind").alias("known"))
    known = seeds
    while True:
        marked = edges.select("value", "pattern").distinct().join(known, "value", "left")
        counts = marked.groupBy("pattern", "known").agg(F.count("*").alias("n"))
        kinds = F.filter(F.collect_list(F.struct("n", "known")), lambda x: x["known"].isNotNull())
        patterns = counts.groupBy("pattern").agg(F.sum("n").alias("all"), F.array_max(kinds).alias("best"))
        patterns = patterns.where((F.col("best.n") >= least_seeds) & (F.col("best.n") >= least_confidence * F.col("all")))
        trusted = patterns.select("pattern", F.col("best.known").alias("kind"), (F.col("best.n") / F.col("all")).alias("confidence"))
        new = marked.where("known is null").select("value", "pattern").join(trusted, "pattern")
        new = new.groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best")).select("value", F.col("best.kind").alias("known"))
        new = stored(new, "discovered")
        if new.isEmpty():
            break
        known = stored(known.unionByName(new), "known-values")
    return known.join(seeds.select("value"), "value", "left_anti").select("value", F.col("known").alias("kind"))


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id and `spans` (start, rank, end, kind), and `formatted_spans` without learned ones."""
    scanned = stored(scan(docs, id_column, text_column), "scanned")
    each = scanned.where(F.size("instances") > 0).select("row", F.explode("instances").alias("x")).select("row", "x.*")
    learned = learn(each).withColumnRenamed("kind", "learned")
    ranks = F.array_position(F.array(*map(F.lit, KINDS)), F.col("learned")).cast("int") - 1
    span = F.struct("start", ranks.alias("rank"), "end", F.col("learned").alias("kind"))
    more = each.where("kind is null").select("row", "value", "start", "end").join(learned, "value").groupBy("row").agg(F.collect_list(span).alias("more"))
    joined = scanned.select(id_column, "row", "spans").join(more, "row", "left")
    every = F.sort_array(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    return joined.select(id_column, every.alias("spans"), F.col("spans").alias("formatted_spans"))


def document_spans(docs: DataFrame) -> DataFrame:
    """Per document how many spans of each kind have a fixed format, their digest and all spans."""
    found = find(docs.select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.filter("formatted_spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("formatted_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mask(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with every span of personal data replaced by its kind in angle brackets.

    Spans that overlap are replaced as one, named after the first.
    """
    marked = docs.withColumn("_key", F.struct(*(v.alias(k) for k, v in text_key(F.col(text_column)).items())))
    found = find(marked, "_key", text_column).where(F.size("spans") > 0).groupBy("_key").agg(F.min("spans").alias("_spans"))

    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts, spans):
            text, parts, end = text.as_py() or "", [], 0
            for span in some.as_py() or ():
                if span["start"] >= end:
                    parts += [text[end : span["start"]], f"<{span['kind']}>"]
                end = max(end, span["end"])
            out.append("".join(parts) + text[end:])
        return pa.array(out, pa.string())

    joined = marked.join(found, "_key", "left")
    changed = F.when(F.col("_spans").isNotNull(), F.arrow_udf(masked, "string")(text_column, "_spans")).otherwise(F.col(text_column))
    return joined.withColumn(text_column, changed).select(*(F.col(f"`{c}`") for c in docs.columns))
