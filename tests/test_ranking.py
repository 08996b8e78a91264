from cohortclimate.operators import cities

# A made-up page: an infobox, a commented-out table and a script holding table
# markup come before the ranking; a second wikitable follows it.
PAGE = """<html><head><script>var s = '<table class="wikitable"><tr><td>9</td></tr></table></p>';</script></head>
<body><table class="infobox"><tr><td>skip me</td></tr></table>
<!-- <table class="wikitable"><tr><td>0</td><td>0</td><td>Old</td><td>Old</td><td>1</td></tr></table> -->
<table class="sortable wikitable">
<tr><th>Rank</th><th>Other</th><th>City</th><th>Country</th><th>Arrivals</th></tr>
<tr><td>10</td><td>4</td><td>Port Élan</td><td>&nbsp;<a href="/b">Borea</a></td><td>1,200,000<sup>[7]</sup></td></tr>
<tr><td>2
</td><td></td><td><a href="/a">Alder</a></td><td>Arcadia</td><td>9,500,100</td></tr>
<tr><td></td><td>9</td><td>Unranked</td><td>Arcadia</td><td>800</td></tr>
<tr><td>66</td><td>1</td><td>Farside</td><td>Borea</td><td>700</td></tr>
<tr><td colspan="2">merged</td><td>X</td><td>Y</td></tr>
<tr><td>7a</td><td>1</td><td>Bad</td><td>Rank</td><td>10</td></tr>
<tr><td>8</td><td>1</td><td>No</td><td>Digits</td><td>n/a<sup>[3]</sup></td></tr>
</table>
<table class="wikitable"><tr><th>a</th></tr><tr><td>1</td><td>2</td><td>Z</td><td>Z</td><td>5</td></tr></table>
</body></html>"""


def _pages(spark):
    rows = [(1, "https://example.org/a", PAGE), (2, "https://example.org/err", "<html>error</html>")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_proposed_stations_share_the_citys_words_in_order(spark):
    ranked = spark.createDataFrame(
        [(1, "Zürich", "Schweiz"), (2, "London", "England"), (3, "New York", "U.S.A."), (4, "--", None), (5, None, "X"),
         (6, "Oslo", "Norge"), (6, "Oslo", "Norge")], "rank long, city string, country string")
    stations = spark.createDataFrame(
        [("SZ1", "ZURICH-KLOTEN"), ("SZ1", "ZURICH-KLOTEN"), ("UK1", "LONDONDERRY"), ("US1", "NEW YORK, new york"),
         ("US2", "YORK NEW"), ("US3", "NEW"), ("XX1", "Zürich"), ("XX2", ""), ("XX3", None)],
        "station string, name string")
    countries = spark.createDataFrame([("SZ", "SCHWEIZ"), ("US", "Canada"), (None, None)], "code string, name string")
    profiles = spark.createDataFrame([("ZURICH-KLOTEN", "SZ1"), ("OTHER", "US1")], "name string, station string")
    found = cities.propose_stations(ranked, stations, countries, profiles).collect()
    assert sorted((r["rank"], r.station or "", r.name, r.same_country, r.has_profile) for r in found) == [
        (1, "SZ1", "ZURICH-KLOTEN", True, True), (1, "XX1", "Zürich", None, False),
        (2, "", None, None, None), (3, "US1", "NEW YORK, new york", False, False), (4, "", None, None, None),
        (5, "", None, None, None), (6, "", None, None, None), (6, "", None, None, None)]
