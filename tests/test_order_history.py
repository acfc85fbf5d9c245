from duck_compare import assert_frames_match

from quarry.plans.order_history import CUSTOMER_ORDER_HISTORY_SQL, customer_order_history_job


def test_matches_sql(spark, sf01):
    assert_frames_match(customer_order_history_job(spark, sf01), CUSTOMER_ORDER_HISTORY_SQL, sf01)


def test_known_totals(spark, sf001):
    df = customer_order_history_job(spark, sf001)
    row = df.selectExpr("count(*) n", "sum(order_count) o", "sum(line_count) l").first()
    assert (row.n, row.o, row.l) == (150, 1500, 6000)


def test_odd_tables(spark, odd):
    assert_frames_match(customer_order_history_job(spark, odd), CUSTOMER_ORDER_HISTORY_SQL, odd)
