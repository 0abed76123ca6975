"""Languages of texts that are made up for the tests from the letters and endings of each."""

import random

from trialguard.llm.language import LanguageModel, document_languages, fit_on_texts, held_out, presence, with_language

PARTS = {"de": "sch ung ein ü ß ich keit der", "fr": "eau eux é è ment ou les qu", "en": "th ing ed wh sh tion ly y"}


def _text(draw, language, words):
    parts = PARTS[language].split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(words))


def _documents(spark, count=240):
    draw = random.Random(4)
    languages = [draw.choice(["de", "fr", "en", "en", "en"]) for _ in range(count)]
    rows = [(n, _text(draw, x, draw.randint(8, 80)), x) for n, x in enumerate(languages)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), dict(enumerate(languages))


def test_held_out_documents_get_their_language(spark):
    docs, languages = _documents(spark)
    found = document_languages(docs).collect()
    assert len(found) == len(languages) and all(0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.held_out]
    assert len(tested) > 40 and sum(r.lang_pred == languages[r.doc_id] for r in tested) >= 0.97 * len(tested)


def test_held_out_languages_teach_nothing(spark):
    docs, _ = _documents(spark)
    changed = docs.selectExpr("doc_id", "text", "if(crc32(cast(doc_id as string)) % 3 = 1, 'xx', lang) as lang")
    assert sorted(map(tuple, document_languages(changed).collect())) == sorted(map(tuple, document_languages(docs).collect()))


def test_the_end_of_a_very_long_text_counts(spark):
    docs, _ = _documents(spark)
    model = fit_on_texts(docs)
    assert isinstance(model, LanguageModel)
    draw = random.Random(5)
    long = " ".join(["0123"] * 600_000) + _text(draw, "fr", 60)
    assert with_language(spark.createDataFrame([(1, long)], "doc_id long, text string"), model).first().lang_pred == "fr"
    assert (presence([long]) > 0).sum() > 50


def test_odd_rows(spark):
    docs, _ = _documents(spark)
    odd = [(1, None, "a"), (2, "", "b"), (3, "12 ½ !", "c"), (None, "ing thing", "d"), (None, "ing thing", "d")]
    odd = spark.createDataFrame(odd, "doc_id long, text string, lang_pred string")
    found = with_language(odd, fit_on_texts(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "en"), (0, "en"), (1, "und"), (2, "und"), (3, "und")]
    assert {r.score for r in found if r.lang_pred == "und"} == {0.0}
    unlabelled = odd.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in document_languages(unlabelled).collect()} == {"und"}
    assert document_languages(docs.limit(0)).collect() == []
    assert odd.where(held_out()).where("doc_id is null").count() == 0
