"""What the reports promise beyond the rows that SQL states."""

from quarry.operators import quality, text
from quarry.plans import accounts, purchases
from tests.compare import canon, spark_rows


def test_page_breaks_do_not_matter(spark):
    # made-up pages: a sentence over three pages, repeats, a null page and empty ones
    words = "The cat sat.  A dog\nran far . The cat sat.One owl. Ünder a tree. Owl. Cat. e.g. this".split(" ")
    one = [(1, 1, " ".join(words)), (2, 1, "The cat sat"), (3, 1, " . ")]
    many = [(1, k + 1 + 1500 * (k > 6), w) for k, w in enumerate(words)] + [(1, 9999, None), (2, 3, "The"), (2, 4, ""), (2, 7, "cat"), (2, 8, "sat"), (3, 1, "."), (3, 2, "")]
    table = lambda rows: spark.createDataFrame(rows, "doc_id bigint, page int, text string")
    found = text.page_sentences(table(many))
    assert canon(spark_rows(found)) == canon(spark_rows(text.page_sentences(table(one))))
    assert [r.sentence for r in found.filter("doc_id = 1").orderBy("sentence_no").collect()][:4] == ["The cat sat", "A dog ran far", "One owl", "Ünder a tree"]
    best = text.summaries(found)
    assert canon(spark_rows(best)) == canon(spark_rows(text.summaries(text.page_sentences(table(one)))))
    assert {(r.doc_id, r["rank"]) for r in best.collect()} == {(1, 1), (1, 2), (1, 3), (2, 1)}


def test_planted_faults_are_set_aside(spark):
    # made-up rows with one fault of each kind
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 3), (None, 1, 1), (2, 1, None)], "a int, b int, parent int")
    found = quality.broken_constraints(child, ["a", "b"], {"parent": (parent, "id")}).collect()
    assert sorted((r.rule, r["columns"], r.missing, r.row) for r in found) == [
        ("foreign_key", "parent", False, '{"a":1,"b":2,"parent":3}'), ("foreign_key", "parent", True, '{"a":2,"b":1}'),
        ("primary_key", "a,b", False, '{"a":1,"b":1,"parent":1}'), ("primary_key", "a,b", False, '{"a":1,"b":1,"parent":2}'),
        ("primary_key", "a,b", True, '{"b":1,"parent":1}')]


def test_constraint_report_counts_its_quarantine(spark, base, tmp_path):
    report = accounts.schema_constraint_report(spark, base, str(tmp_path))
    rows = report.collect()
    assert len(rows) == 14
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(r.n_null + r.n_bad for r in rows)


def test_every_buyer_belongs_to_one_cohort(spark, base):
    cells = purchases.buyer_cohort_retention(spark, base).filter("month_no = 0").collect()
    buyers = spark.read.parquet(f"{base}/purchases.parquet").select("buyer").dropna().distinct().count()
    assert sum(r.cohort_size for r in cells) == buyers and all(r.retention == 1 for r in cells)
