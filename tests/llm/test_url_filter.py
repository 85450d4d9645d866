import math
import random

import pyspark.sql.functions as F

from routelens.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_host_path_and_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "x://badexample.net": ("badexample.net", "", None),
        "x://my.org/fr/": ("my.org", "/fr/", "org/fr/"),
        "x://my.org?/fr/": ("my.org", "", None),
        "x://a#b://c.net/": ("a", "", None),
        "x://\nk.net/a\nb": ("\nk.net", "/a\nb", "net/"),
        "no scheme.net/": ("", "", None),
        "://": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = url_filter.host(F.col("url")), url_filter.path(F.col("url"))
    for r in table.select("url", host.alias("h"), path.alias("p"), url_filter.matching_rule(host, path, RULES).alias("r")).collect():
        assert (r.h, r.p, r.r) == cases[r.url], r.url


def made_up_urls(rng, n):
    """Articles with spelled-out titles against pages with session numbers."""
    rows = []
    for _ in range(n):
        site = f"https://site{rng.randrange(50)}.example/"
        title = "-".join(rng.choices(["river", "history", "music", "garden", "science"], k=3))
        rows.append((site + title, True) if rng.random() < 0.5 else (f"{site}p?sid={rng.getrandbits(48):x}", False))
    return rows


def test_held_out_urls_are_told_apart(spark):
    rng = random.Random(4)
    schema = "url string, accepted boolean"
    model = url_filter.fit_url_model(spark.createDataFrame(made_up_urls(rng, 600) + [(None, True), ("x", None)], schema))
    held = spark.createDataFrame(made_up_urls(rng, 300), schema)
    right = held.where(model.allows(F.col("url")) == F.col("accepted")).count()
    assert right >= 285
    assert model.ratio(None) == model.ratio("") == 0.0


def test_without_labels(spark):
    model = url_filter.fit_url_model(spark.createDataFrame([], "url string, accepted boolean"))
    assert model.ratio("http://a.example/") == 0.0


def test_copies_of_a_table_teach_the_same(spark):
    table = spark.createDataFrame(made_up_urls(random.Random(5), 300), "url string, accepted boolean")
    ten = table.crossJoin(spark.range(10)).drop("id").repartition(7)
    for most in (url_filter.LABELLED, 100):
        assert url_filter.fit_url_model(table, most) == url_filter.fit_url_model(ten, most)


def test_ratio_equals_counting_by_hand(spark):
    """With each context's counts found by looking through all URLs again."""
    rows = made_up_urls(random.Random(6), 40)
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "url string, accepted boolean"))
    learnt = spark.createDataFrame(rows, "url string, accepted boolean").distinct().where(url_filter._learnt(F.col("url"))).collect()
    texts = [("\x02" * url_filter.ORDER + r.url + "\x03", r.accepted) for r in learnt]

    def count(part, followed, accepted):
        ends = len(part) - followed
        return sum(
            t[i - ends : i - ends + len(part)] == part for t, a in texts if a == accepted for i in range(url_filter.ORDER, len(t))
        )

    def share(text, i, accepted):
        p = 1 / model.characters
        for n in range(url_filter.ORDER + 1):
            context, longer = text[i - n : i], text[i - n : i + 1]
            if count(context, 0, True) + count(context, 0, False) < url_filter.LEAST_COUNT:
                break
            known = count(longer, 1, True) + count(longer, 1, False) >= url_filter.LEAST_COUNT
            p = ((count(longer, 1, accepted) if known else 0) + 2 * p) / (count(context, 0, accepted) + 2)
        return p

    for url in ("https://site1.example/river-music", "p?sid=12", "~"):
        text = "\x02" * url_filter.ORDER + url + "\x03"
        by_hand = sum(math.log(share(text, i, True) / share(text, i, False)) for i in range(url_filter.ORDER, len(text)))
        assert math.isclose(model.ratio(url), by_hand / (len(url) + 1), abs_tol=1e-9)
