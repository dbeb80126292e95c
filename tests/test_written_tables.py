"""Jobs write their side tables also when no folder is named."""

import glob
import os

import pytest

from quarry.plans import accounts, portfolio, statements, text_jobs, uploads
from quarry.session import checkpoint_root


@pytest.mark.parametrize("job, options, folder, tables", [
    (accounts.order_validation_report, {}, "order-validation", ["valid_orders", "failed_orders", "user_metrics"]),
    (uploads.ingest_csv_uploads, {}, "csv-uploads", ["rows", "quarantine", "file_types"]),
    (statements.statement_comparison_report, {}, "statement-comparison", ["comparison_report"]),
    (portfolio.best_strategy, {}, "best-strategy", ["best_weights"]),
    (portfolio.portfolio_strategy_backtest, {}, "strategy-backtest", ["performance", "weights", "factor_regression", "bootstrap_sharpe", "stress_test"]),
    (text_jobs.review_sentiment_report, {}, "review-sentiment", ["top_words", "top_words_by_score", "reviews", "distribution"]),
])
def test_side_tables(spark, job, options, folder, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pattern = f"{checkpoint_root(spark).removeprefix('file:')}/{folder}-*"
    before = set(glob.glob(pattern))
    result = job(spark, base, **options)
    (path,) = set(glob.glob(pattern)) - before
    if tables is None:
        assert spark.read.option("header", True).csv(path).count() > 0
        return
    written = {name: spark.read.parquet(f"{path}/{name}") for name in tables}
    assert sorted(os.listdir(path)) == sorted(tables)
    if folder == "order-validation":
        assert written["valid_orders"].count() + written["failed_orders"].count() == result.count()
        assert written["valid_orders"].filter("error is not null").isEmpty()
        assert written["user_metrics"].count() >= accounts.users(spark, base).count()
    else:
        assert written[tables[0]].count() > 0
