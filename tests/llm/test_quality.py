from pyspark.sql import functions as F

from offerloom.llm.quality import fit_quality, grade_documents


def graded(documents, prose, first, n):
    """Texts made up for the test: shouting is grade 0, rude words grade 1, the rest grade 2."""
    rows = []
    for k in range(first, first + n):
        text = prose(k, 20 + k % 200)
        rows.append((k, " ".join(f"{w.upper()}!!" for w in text.split()) if k % 3 == 0 else f"{text} blockhead {text}" if k % 3 == 1 else text))
    return documents(rows).withColumn("grade", F.col("doc_id") % 3)


def test_held_out_grades(documents, prose):
    model = fit_quality(graded(documents, prose, 0, 900))
    found = grade_documents(graded(documents, prose, 10_000, 300), model).toPandas()
    found["grade"] = found.doc_id % 3
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    mean = found.groupby("grade").expected_grade.mean()
    assert mean[0] < 0.5 < mean[1] < 1.5 < mean[2]
    assert ((found.p_highest >= 0.5) == (found.grade == 2)).mean() >= 0.97


def test_odd_rows(documents, prose):
    model = fit_quality(graded(documents, prose, 0, 300))
    odd = documents([(1, None), (2, ""), (None, "GO!! AWAY!!"), (3, prose(5, 100_000)), (4, "a"), (4, "a")]).withColumn("p_highest", F.lit("x"))
    found = grade_documents(odd, model).collect()
    assert len(found) == 6 and all(0 <= r.expected_grade <= 2 and 0 <= r.p_highest <= 1 for r in found)
    assert grade_documents(documents([]), model).collect() == []


def test_without_ratings_all_reach_the_highest_grade(documents):
    model = fit_quality(documents([]).withColumn("grade", F.lit(None).cast("int")))
    assert grade_documents(documents([(1, "some words")]), model).first().p_highest == 1
