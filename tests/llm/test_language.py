import random

from pyspark.sql import functions as F

from offerloom.llm.language import codewords, fit_languages, identify_languages

# made-up languages: words are strung together from the syllables of each
SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "sch ein ber ung ich", "cc": "ça eau ier ré vi", "dd": "жи ло ка ме ру", "ee": "ción ado ñe lla por"}


def text(lang, seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def rows(documents, seed, n):
    made = [(seed + k, text(lang, seed + k, 1 + k % 30), lang) for k, lang in enumerate(sorted(SYLLABLES) * n)]
    labels = F.create_map(*(F.lit(x) for i, _, lang in made for x in (i, lang)))
    return documents([(i, t) for i, t, _ in made]).withColumn("lang", labels[F.col("doc_id")])


def test_held_out_texts_are_told_apart(documents):
    docs = rows(documents, 0, 40)
    model = fit_languages(docs, F.col("doc_id") < 100)
    found = identify_languages(docs.where("doc_id >= 100"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert found.columns == [*docs.columns, "lang_pred", "score", "ambiguous"]
    assert found.where("score < 0 OR score > 1").count() == 0


def test_odd_rows(documents):
    model = fit_languages(rows(documents, 0, 20))
    odd = documents([(1, None), (2, ""), (3, "12 ?!"), (None, text("bb", 1, 9)), (4, text("cc", 2, 60_000)), (4, text("cc", 2, 60_000))]).withColumn("score", F.lit("x"))
    got = sorted((r.doc_id or 0, r.lang_pred, round(r.score, 3), r.ambiguous) for r in identify_languages(odd, model).collect())
    assert got == [(0, "bb", 1, False), (1, "und", 0, True), (2, "und", 0, True), (3, "und", 0, True), (4, "cc", 1, False), (4, "cc", 1, False)]
    assert identify_languages(documents([]), model).collect() == []


def test_without_labels_nothing_is_known(documents):
    model = fit_languages(documents([]))
    assert identify_languages(documents([(1, "some words")]), model).first().lang_pred == "und"


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 20, 60):
        code = codewords(n)
        apart = [(a != b).sum() for k, a in enumerate(code) for b in code[:k]]
        assert min(apart) >= max(1, code.shape[1] / 4)


def test_a_text_is_judged_by_itself(documents):
    """Alone, in any company and in any order a text has the same language, however short it is."""
    model = fit_languages(rows(documents, 0, 20))
    texts = [text(lang, k, 1 + k % 3)[: 1 + k % 7] for k, lang in enumerate(sorted(SYLLABLES) * 60)] + ["ok", "a", "\u00bd", "\u00b2 \u2460 7", "\u0967"]
    alone = [tuple(column[0] for column in model.predict([t])) for t in texts]
    assert list(zip(*model.predict(texts))) == alone
    assert list(zip(*model.predict(texts[::-1]))) == alone[::-1]
    assert [found for found, _, _ in alone[-3:]] == ["und"] * 3


def test_learning_is_the_same_in_any_partitioning(documents):
    docs = rows(documents, 0, 20)
    assert (fit_languages(docs.repartition(1)).weights == fit_languages(docs.repartition(9)).weights).all()
