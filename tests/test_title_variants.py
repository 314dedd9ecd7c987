"""Near misses of titles, on made-up spellings and on the small dump."""

from vertexloom.plans import title_variants as tv


def test_variants_of_made_up_titles(spark):
    titles = spark.createDataFrame([(t,) for t in ("Café", "CAFÉ", "Straße", "a b", "Alone")], "id string")
    links = [("Café", "STRASSE　"), ("Café", "STRASSE　"), ("a b", "STRASSE　"), ("a b", "Café"), ("a b", "a  b"), ("a b", "Alone")]
    found = tv.title_variants(titles, spark.createDataFrame(links, "src string, dst string"))
    assert sorted(map(tuple, found.collect())) == [
        ("CAFÉ", True, "Café", 0, 0),
        ("Café", True, "CAFÉ", 1, 1),
        ("STRASSE　", False, "Straße", 3, 2),
    ]


def test_variants_in_the_dump(spark, small):
    for row in tv.dump_title_variants(spark, small).collect():
        assert row.text != row.near_title and tv.caseless(row.text) == tv.caseless(row.near_title)
        assert row.is_title or row.links >= row.sources >= 1
