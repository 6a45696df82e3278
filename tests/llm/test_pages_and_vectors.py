"""URL verdicts and embedding links against brute-force versions."""

import numpy as np

from mentiongraph.llm import url_filter, vector_duplicates


def test_hosts_paths_and_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"), "http://b.net": ("b.net", "", None, "allow"),
        "x://example.com/de/?q=/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://a.org#/fr/": ("a.org", "", None, "allow"),
    }
    frame = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    rows = url_filter.judge(frame).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [*cases.values()]
    assert url_filter.judge(frame.limit(0)).count() == 0


def test_a_template_with_bad_pages_is_rejected(spark):
    rows = [("h", f"/ads/{i}", 1) for i in range(40)] + [("h", f"/news/{i}", 0) for i in range(40)] + [("h", "/new/1", None)]
    found = url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    assert {r.template: r.rejected for r in found} == {"/ads/*": True, "/news/*": False, "/new/*": False}


def test_a_blocked_section_says_nothing_about_the_others(spark):
    sections = ["de", *(f"section-{a}{b}" for a in "abcde" for b in "abcde")]
    for count in (3, 21, 26):
        urls = [f"http://www.example.com/{s}/{kind}/{i}" for s in sections[:count] for kind in ("news", "shop") for i in range(20)]
        rows = url_filter.judge(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")).collect()
        assert {r.path.split("/")[1] for r in rows if r.verdict == "block"} == {"de"}


def test_pages_of_labelled_documents_decide_their_templates(spark):
    # made-up pages: nearly all under /ads show bad documents; every fourth page shows a document without a label
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice([*"aeinorstü"], 6))
    texts = [" ".join(word() for _ in range(12)) for _ in range(200)]
    bad = [int(i % 2 == 0 and i % 50 != 0) for i in range(200)]
    documents = spark.createDataFrame([(i, t + ", and more") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - b, 0) for i, b in enumerate(bad) if i % 4], "doc_id long, quality int, toxic int")
    pages = [(i, f"http://a.org/{'news' if i % 2 else 'ads'}/{i}", f"<TITLE>{t[:60].replace(' ', ' &amp; ')}</title>") for i, t in enumerate(texts)]
    pages += [(200, "http://a.org/ads/x1", None), (201, None, "<title>short</title>")]
    labelled = url_filter.with_labels(spark.createDataFrame(pages, "page_id long, url string, html string"), documents, labels)
    assert {r.page_id: r.bad for r in labelled.collect()} == {i: bad[i] if i < 200 and i % 4 else None for i in range(202)}
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(labelled).collect()}
    held_out = [i for i in range(200) if i % 4 == 0]
    assert np.mean([(verdicts[i] == "block") == bad[i] for i in held_out]) > 0.9
    assert (verdicts[1], verdicts[200], verdicts[201]) == ("allow", "block", "allow")


def test_embedding_links_with_a_large_common_part(spark):
    rng = np.random.default_rng(9)
    common = np.zeros(64)
    common[0] = 0.9
    apart = rng.normal(size=(500, 64))
    apart[:, 0] = 0
    first = common + apart / np.linalg.norm(apart, axis=1, keepdims=True) * np.sqrt(1 - 0.9**2)
    turn = rng.normal(size=first.shape)
    turn -= (turn * first).sum(axis=1, keepdims=True) * first
    second = 0.981 * first + np.sqrt(1 - 0.981**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack([first, second]))]
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links > 0").count() >= 0.97 * len(rows)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 64))
    vectors = np.repeat(centres, 12, axis=0) + rng.normal(size=(720, 64)) * 0.09
    rows = [(i, [float(x) for x in v.astype(np.float32)], int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0] * 3, [1.0] * 3]
    frame = spark.createDataFrame(rows + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None)], "vec_id long, embedding array<float>, label int")
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vector_duplicates.near_vectors(frame).collect()}
    assert len(found) == frame.count()
    counts = np.array([found[r[0]].n_links for r in rows])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.97 * linked.sum() > 0
    assert [found[2000 + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1] and found[3000].n_links == 0
    assert vector_duplicates.near_vectors(frame.limit(0)).count() == 0


def test_embeddings_with_repeated_and_missing_ids(spark):
    axis = lambda k: [float(i == k) for i in range(8)]
    near = [1.0, 0.0001, *[0.0] * 6]
    rows = [(1, axis(0)), (1, axis(0)), (2, axis(1)), (3, axis(2)), (3, axis(3)), (4, axis(3)), (None, axis(4)), (5, near)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, vector_duplicates.near_vectors(frame).collect()), key=str)
    assert found == sorted([
        (1, 2, 1, True), (1, 2, 1, True), (5, 2, 1, False), (2, 0, 2, True),
        (3, 0, 3, True), (3, 1, 3, True), (4, 1, 3, False), (None, 0, None, None),
    ], key=str)
