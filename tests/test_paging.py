"""A pick beyond the first page, through the whole job from landed tables.  All rows are made up for the test."""

from revlens.plans import drilldown
from revlens.sources.feeds import read_table


def test_pick_on_a_later_page_resolves(spark, sf0001, scratch):
    """Twenty-five reviews match; the fourth row of the third page, sorted by customer, is that of customer 24."""
    for name in ("review_lines", "catalog_lines"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    like = read_table(spark, sf0001, "market_reviews")
    rows = spark.range(1, 26).selectExpr(
        "concat('R', id) AS review_id", "'US' AS marketplace", "concat('C', lpad(id, 3, '0')) AS customer_id", "'P1' AS product_id", "'Copper Kettle' AS product_title",
        "'Kitchen' AS product_category", "5 AS star_rating", "0 AS helpful_votes", "'Y' AS verified_purchase", "'Fine' AS review_headline", "concat('Boils ', id) AS review_body",
        "date'2016-03-01' AS review_date",
    )
    like.limit(0).unionByName(rows, allowMissingColumns=True).write.parquet(f"{scratch}/market_reviews.parquet")
    spark.createDataFrame([(1, "kettle")], "query_id long, search_input string").selectExpr("*", "timestamp'2019-01-01' AS requested_at").write.parquet(f"{scratch}/search_requests.parquet")
    by_customer = [("customer_id", "asc")]
    picks = [(1, 1, by_customer, 2, 3), (2, 1, by_customer, 0, 0), (3, 1, by_customer, 2, 5), (4, 1, None, -1, 0)]
    schema = "selection_id long, query_id long, sort_by array<struct<column_id:string,direction:string>>, page int, row_on_page int"
    spark.createDataFrame(picks, schema).write.parquet(f"{scratch}/hit_selections.parquet")

    assert {r.selection_id: r.customer_id for r in drilldown.run_select_hit(spark, scratch).collect()} == {1: "C024", 2: "C001"}
    pages = drilldown.run_page_results(spark, scratch).groupBy("selection_id").count().collect()
    assert {r.selection_id: r["count"] for r in pages} == {1: 5, 2: 10, 3: 5}
    assert drilldown.run_hits_with_customers(spark, scratch).where("total_purchase = 1").count() == 2
