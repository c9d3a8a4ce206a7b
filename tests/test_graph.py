"""Connected components on small links made up for the tests."""

from shoptrail.operators import graph


def test_links_of_a_long_chain_shrink(spark, monkeypatch):
    sizes, stored = [], graph._stored

    def counted(rows):
        kept = stored(rows)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "_stored", counted)
    links = spark.range(200).selectExpr("id + 1 AS a", "id AS b")
    assert {tuple(r) for r in graph.components(links).collect()} == {(k, 0) for k in range(1, 201)}
    assert sum(sizes) < 8 * 200


def test_components_of_odd_links(spark):
    rows = [(5, 3), (3, 5), (5, 3), (9, 5), (7, 7), (None, 3), (2, None), (-4, 8), (12, 11), (11, 8)]
    found = graph.components(spark.createDataFrame(rows, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(5, 3), (8, -4), (9, 3), (11, -4), (12, -4)]
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
