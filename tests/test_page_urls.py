"""Pagination patterns on made-up listing URLs."""

from quarry.operators.text import expand_page_urls


def test_patterns_scheme_and_no_pattern(spark):
    # Made-up listing URLs, one per pagination style.
    seeds = spark.createDataFrame(
        [("shop.example/r?page=1&x=page=9",), ("https://a.example/list?start=10",), ("b.example/page/1/x",),
         ("c.example/Review-or0-item",), ("d.example/plain",)], "url string")
    got = {(r.seed_url, r.page): r.page_url for r in expand_page_urls(seeds, "url", 3).collect()}
    assert got[("shop.example/r?page=1&x=page=9", 2)] == "https://shop.example/r?page=2&x=page=9"
    assert got[("https://a.example/list?start=10", 3)] == "https://a.example/list?start=30"
    assert got[("b.example/page/1/x", 3)] == "https://b.example/page/3/x"
    assert got[("c.example/Review-or0-item", 1)] == "https://c.example/Review-or0-item"
    assert got[("c.example/Review-or0-item", 3)] == "https://c.example/Review-or20-item"
    assert [k for k in got if k[0] == "d.example/plain"] == [("d.example/plain", 1)]
    assert got[("d.example/plain", 1)] == "https://d.example/plain"
