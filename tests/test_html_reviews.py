"""The review selector cascade on made-up pages (all markup below is invented for the test)."""

from quarry.operators import text
from quarry.operators.html_reviews import extract


def test_stage_a_prefers_p_then_div_then_id_per_word():
    html = """<html><body><nav>menu</nav>
    <div class="comment-box">div comment</div>
    <p class="user-comment">first &amp; best</p>
    <p class="user-comment">  </p>
    <p class="user-comment">first &amp; best</p>
    <p class="review">a review</p></body></html>"""
    # "comment" comes before "review", and p before div: only the p comments are taken.
    assert extract(html) == ["first & best"]


def test_id_fallback_and_nested_text():
    html = '<div id="testimonial-1">Great <b>value</b> &eacute;t&eacute; 🙂</div><span>other</span>'
    assert extract(html) == ["Great value été 🙂"]


def test_stage_b_only_when_stage_a_finds_nothing():
    html = """<div class="review-text">B one</div><span class="comment-text">B two</span>
    <p class="review-content">B three</p><div class="x">noise</div>"""
    # Stage A still applies: for "review", p elements come before div elements.
    assert extract(html) == ["B three"]
    html2 = '<span class="review-text">only span</span><script>var review = 1;</script>'
    assert extract(html2) == ["only span"]


def test_pages_without_reviews_and_null_html():
    assert extract("<html><body><p>nothing here</p></body></html>") == []
    assert extract(None) == []


def test_pages_reach_python_a_few_at_a_time(spark):
    """Arrow batches would hold thousands of whole pages in a worker's memory."""
    pages = spark.createDataFrame([("u", 1, '<p class="review">fine</p>'), ("v", 1, None)], "url string, page int, html string")
    found = text.extract_reviews(pages)
    assert [tuple(r) for r in found.collect()] == [("u", 1, 1, "fine")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
