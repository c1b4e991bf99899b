"""Row-level rules on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitewright.config import DEFAULT_LANGUAGES
from sitewright.functions.language import lookup_language
from sitewright.functions.params import post_references
from sitewright.functions.text import slug, slug_path
from sitewright.functions.urls import link_kind
from sitewright.operators.hierarchy import ancestor_closure
from sitewright.operators.ids import assign_dense_ids

FRAME = ('<iframe width="{w}" height="{h}" src="https://www.tube.example.com/embed/{v}" '
         'frameborder="0" allowfullscreen></iframe>')


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_post_references_json_and_lines(spark):
    rows = one_col(spark, [
        '{"params_references0":"http%3A%2F%2Fa.org%2Fx","x":"y","params_references1":"b+c"}',
        'params_references0="http%3A%2F%2Fa"\nnoise\nparams_references1=plain\nparams_references0=second',
        '{bad', '', None, 'params_polls=""\nkey=value'])
    got = [r.r for r in rows.select(post_references(F.col("x")).alias("r")).collect()]
    assert got[0] == ["http://a.org/x", "b+c"]
    assert got[1] == ["second", "plain"]
    assert got[2] == [] and got[3] == [] and got[4] == [] and got[5] == []


def test_slug_rules_and_laws(spark):
    words = ["Hello, World!", "  Đôờiphư   Bé ", "--a--b--", "!!!", "ÀÉÎ õ ü", "x_y z", "123 Go"]
    df = one_col(spark, words)
    once = df.select(slug(F.col("x")).alias("s"))
    got = [r.s for r in once.collect()]
    assert got[:4] == ["hello-world", "đôờiphư-bé", "a-b", ""]
    assert got[5] == "x-y-z"
    twice = [r.s for r in once.select(slug(F.col("s")).alias("s")).collect()]
    assert twice == got
    upper = [r.s for r in df.select(slug(F.upper("x")).alias("s")).collect()]
    assert upper == got
    path = one_col(spark, ["A b/C d/", "x/ /y"]).select(slug_path(F.col("x")).alias("p")).collect()
    assert [r.p for r in path] == ["a-b/c-d/", "x//y"]


def test_language_lookup_steps(spark):
    codes = ["en-GB", "de-DE", "pt-BR", "es-ES", "fr-FR", "*", "", None, "vi_VN"]
    out = one_col(spark, codes).select(lookup_language(F.col("x"), DEFAULT_LANGUAGES).alias("l"))
    assert [r.l for r in out.collect()] == [
        "en_US", "de_AT", "pt_BR", None, "fr_FR", None, None, None, "vi_VN"]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    ids = [5, 1, 100, 7, 3, 42, 8, 9, 10_000, 2]
    base = spark.createDataFrame([(i,) for i in ids], "article_id bigint")
    want = {i: 10 + rank for rank, i in enumerate(sorted(ids), start=1)}
    for parts, ranges in ((1, 1), (3, 2), (7, 16)):
        got = assign_dense_ids(base.repartition(parts), "article_id", 10, "page_id", ranges)
        assert {r.article_id: r.page_id for r in got.collect()} == want


def test_closure_stops_at_cycles_and_missing_parents(spark):
    # Made-up tree: 4 and 5 point at each other, 6 leads into that cycle, 7's parent is
    # missing and 8 is its own parent.
    tree = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99), (8, 8)], "node bigint, parent bigint")
    closure = ancestor_closure(tree, "test-tree")
    pairs = sorted((r.node, r.ancestor, r.depth) for r in closure.pairs.collect())
    assert pairs == [(1, 1, 0), (2, 1, 1), (2, 2, 0), (3, 1, 2), (3, 2, 1), (3, 3, 0),
                     (4, 4, 0), (4, 5, 1), (5, 4, 1), (5, 5, 0), (6, 4, 1), (6, 5, 2),
                     (6, 6, 0), (7, 7, 0), (8, 8, 0)]
    problems = sorted((r.node, r.problem, r.last_id) for r in closure.problems.collect())
    assert problems == [(4, "cycle", 5), (5, "cycle", 4), (6, "cycle", 5),
                        (7, "missing_parent", 7), (8, "cycle", 8)]


def test_closure_of_a_deep_chain(spark):
    n = 300
    chain = spark.createDataFrame([(i, i - 1) for i in range(1, n + 1)], "node bigint, parent bigint")
    pairs = ancestor_closure(chain, "test-chain").pairs
    assert pairs.count() == n * (n + 1) // 2
    assert pairs.where("node = 300 and ancestor = 1").first().depth == 299


def test_closure_of_repeated_rows(spark):
    # Each row twice, and one without an id: repeats don't multiply from round to round.
    n = 40
    rows = [(i, i - 1) for i in range(1, n + 1)] * 2 + [(None, 2)]
    pairs = ancestor_closure(spark.createDataFrame(rows, "node bigint, parent bigint"), "test-repeats").pairs
    assert sorted((r.node or 0, r.ancestor or 0, r.depth) for r in pairs.collect()) == sorted(
        [(i, j, i - j) for i in range(1, n + 1) for j in range(1, i + 1)] + [(0, 0, 0), (0, 2, 1), (0, 1, 2)])


def test_closure_is_reused_for_the_same_rows_only(spark):
    # Made-up chains: the same rows in another order and partitioning reuse the written
    # closure; one changed parent gives a new walk.
    rows = [(1, 0), (2, 1), (3, 2), (4, 3)]
    first = ancestor_closure(spark.createDataFrame(rows, "node bigint, parent bigint"), "reuse")
    again = ancestor_closure(
        spark.createDataFrame(rows[::-1], "node bigint, parent bigint").repartition(3), "reuse")
    assert again.pairs.inputFiles() == first.pairs.inputFiles()
    changed = ancestor_closure(
        spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3)], "node bigint, parent bigint"),
        "reuse")
    assert changed.pairs.inputFiles() != first.pairs.inputFiles()
    got = sorted((r.node, r.ancestor, r.depth) for r in changed.pairs.collect())
    assert got == [(1, 1, 0), (2, 1, 1), (2, 2, 0), (3, 1, 1), (3, 3, 0),
                   (4, 1, 2), (4, 3, 1), (4, 4, 0)]


def test_json_values_need_a_whole_object(spark):
    from sitewright.functions.params import article_intro_image, post_references

    docs = ['{"image_intro":"a.png"}', "{'image_intro':'a.png'}", '{"image_intro":"a.png"} x', '{"image_intro":"a',
            ' {"image_intro":"a.png"} ', '{"image_intro":"a.png"},{"image_intro":"b.png"}', "", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in docs], "d string")
           .select(article_intro_image(F.col("d"))).collect()]
    assert got == ["/a.png", None, None, None, "/a.png", None, None, None]
    twice = '{"params_references0":"first","params_references1":"b%20c%zz","params_references0":"last"}'
    row = spark.createDataFrame([(twice,)], "d string").select(post_references(F.col("d"))).first()
    assert row[0] == ["last", "b c%zz"]


def test_a_site_address_ends_where_the_text_ends(spark):
    from sitewright.functions.urls import valid_site_url

    rows = spark.createDataFrame([("http://a.org",), ("http://a.org\n",)], "u string").select(valid_site_url(F.col("u")))
    assert [r[0] for r in rows.collect()] == [True, False]
