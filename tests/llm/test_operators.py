"""Corpus operators against plain versions, on small made-up texts that include odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from impressa.llm import exact_dedup, line_dedup, mixing, quality, sentencepiece_codec, simhash_dedup, substring_dedup, suffix_dedup, toxicity
from impressa.llm.html_text import extract_text, html_text
from impressa.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, row string, stats string"
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(40))
# Made-up documents: NULLs, blanks, ties, copies, a long text, a shared passage, and column names the operators use themselves.
ROWS = [
    (1, None, None, None, "x", None), (2, "", "en", "a", None, "s"), (3, " \t\n", "en", "a", None, None),
    (4, LONG, "en", "b", "r", "s"), (5, LONG + " more", "en", "b", "r", "s"), (6, LONG, None, "c", "r", "s"),
    (7, "start here " + PASSAGE + " and on", "en", None, "r", "s"), (8, "elsewhere " + PASSAGE + " stop", "en", "c", "r", "s"),
    (9, "aaaa" * 100, "en", "a", "r", "s"), (10, "é ▁ ﬁ <s>  日本\r\n", "fr", "a", "r", "s"), (11, "short text", "en", "a", "r", "s"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 3, 2: 3, 3: 3, 4: 4, 5: 5, 6: 4, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}
    assert got[1].group_size == 3 and sum(r.kept for r in got.values()) == 8


def test_each_row_has_one_digest_whatever_its_id(spark, tmp_path):
    rows = [(1, "a b"), (1, "ab"), (1, "c"), (None, "d"), (None, "a\tb"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_dedup.duplicate_documents(spark, str(tmp_path)).collect()
    want = [(i, hashlib.sha256("".join((t or "").split()).encode()).hexdigest()) for i, t in rows]
    assert sorted((str(r.doc_id), r.text_sha256) for r in got) == sorted((str(i), d) for i, d in want)


def test_mix_shares_excess_and_never_exceeds_three_copies(spark):
    rows = [(i, "one two three four", s) for i, s in enumerate(["a"] * 10 + ["b"] * 200 + [None] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    targets = {r.source: r.target for r in got}
    assert targets["a"] == 120 and targets["b"] == pytest.approx(2 * targets[None])
    assert sum(targets.values()) == pytest.approx(1640) and max(r.copies for r in got) == 3
    assert mixing.repeat_documents(docs, mixing.cycled_weights(docs)).count() == sum(r.copies for r in got)


def test_repeated_words_are_cut(docs):
    words = {r[0]: (r[1] or "").encode().split() for r in ROWS}
    first = {}
    for i, w in words.items():
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a : a + 13]), i)
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        w = words[r.doc_id]
        gone = {a + k for a in range(len(w) - 12) if first[tuple(w[a : a + 13])] < r.doc_id for k in range(13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_bytes_are_cut(docs):
    seen, want = set(), {}
    for i, text, *_ in ROWS:
        data, gone = (text or "").encode(), set()
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(data[a : a + 100])
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_bytes(docs).collect()} == want


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    # Made-up redelivered document: an edited, a missing and an equal text under one id.
    tail = " ".join(f"tail{i}" for i in range(40))
    edited = "first part " + PASSAGE + " " + tail
    other = " ".join(f"clean{i}" for i in range(60))
    rows = [(1, "start here " + PASSAGE + " and on"), (2, edited), (2, other), (2, None), (2, "short"), (2, edited), (3, other[:300] + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = sorted((r.doc_id, r.text) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert words == sorted([(1, rows[0][1]), (2, "first part " + tail), (2, other), (2, ""), (2, "short"), (2, "first part " + tail), (3, " ".join((other[:300] + " x").split()[-2:]))])
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in suffix_dedup.remove_repeated_bytes(docs).collect())
    assert kept == sorted([(1, rows[0][1]), (2, "first part" + tail), (2, other), (2, ""), (2, "short"), (2, "first part" + tail), (3, " x")])


def test_a_row_without_id_saves_no_copies(spark):
    docs = spark.createDataFrame([(None, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, "other " + PASSAGE + " end")], "doc_id long, text string")
    words = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert words == {None: PASSAGE, 1: PASSAGE, 2: "", 3: "other end"}
    kept = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert kept == {None: PASSAGE, 1: PASSAGE, 2: "", 3: "other  end"}


def test_suffix_array_and_prefixes():
    data = np.random.default_rng(2).integers(97, 99, 200).astype(np.uint8)
    text, order = data.tobytes(), suffix_array(data)
    assert order.tolist() == sorted(range(200), key=lambda i: text[i:])
    shared = common_prefixes(data, order, np.array([0, 50]))
    for n, a, b in zip(shared[1:], order[1:], order):
        assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]


def test_encoding_equals_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    for r in sentencepiece_codec.encode_texts(docs, sentencepiece_codec.default_model()).collect():
        assert r.ids == model.encode(r.text or "") and r.decoded == model.decode(r.ids)


def test_near_duplicates_meet_within_the_radius(docs):
    masks = [m & (1 << 64) - 1 for m in simhash_dedup.covering_masks(4)]
    rng = np.random.default_rng(0)
    for _ in range(500):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not flipped & m for m in masks)
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[5] == groups[6] == 4 and groups[11] == 11


def test_fingerprints_and_their_components(docs):
    """Made-up texts and near copies of them, against fingerprints built word by word and all pairs."""
    import xxhash

    near = [(100 + i, LONG.replace("w1 ", f"x{i} ", i)) for i in range(4)]
    rows = [(r[0], r[1]) for r in ROWS] + near
    prints = {}
    for doc_id, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w.decode() for w in text.encode().split()]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    got = simhash_dedup.near_duplicates(docs.sparkSession.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fp & (1 << 64) - 1, r.component_id) for r in got} == {i: (prints[i], component[i]) for i in prints}


def test_boilerplate_goes_but_its_first_copy_stays(spark):
    rows = [(i, f"own line {i}\nAll rights reserved\n\nend {i}", f"s{i % 12}") for i in range(24)] + [(24, None, "s1")]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == rows[0][1] and got[24] is None
    assert all(got[i] == f"own line {i}\n\nend {i}" for i in range(1, 24))


@pytest.mark.parametrize("sites", [5, 20])
def test_boilerplate_against_plain_counting(spark, sites):
    """Made-up pages; lines stand on 1 to all sites, and one id is used twice."""
    rows = [(i if i != 7 else 6, "\n".join([f"own {i}", *(f"  on {n}\t" for n in range(1, sites + 1) if i % sites < n)]), f"s{i % sites}") for i in range(3 * sites)]
    spread, first = {}, {}
    for doc_id, text, site in rows:
        for line in text.split("\n"):
            spread.setdefault(line.strip(), set()).add(site)
            first[line.strip()] = min(doc_id, first.get(line.strip(), doc_id))
    gone = {line for line, on in spread.items() if 2 * len(on) >= sites and len(on) > 1}
    want = [(i, "\n".join(x for x in text.split("\n") if x.strip() not in gone or first[x.strip()] == i)) for i, text, _ in rows]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == sorted(want)


def test_quality_statistics_and_verdicts(docs):
    got = {r.doc_id: r for r in quality.judge_quality(docs.drop("stats")).collect()}
    assert got[1].stats.n_words == 0 and got[1].base_failed and not got[1].kept
    assert got[4].stats.n_words == 3000 and got[4].stats.word_chars == len(LONG.replace(" ", ""))
    assert len(got) == len(ROWS)


def test_statistics_against_plain_counting(spark):
    """Made-up texts with repeated wording, repeated lines and symbols."""
    draw = np.random.default_rng(4)
    texts = ["\n".join(" ".join(draw.choice(["a", "bb", "#c", "d&"], draw.integers(0, 12))) for _ in range(6)) for _ in range(40)] + ["same words again " * 30]
    for r in quality.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words, lines = r.text.split(), [x for x in r.text.split("\n") if x.split()]
        starts = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(starts) if starts.count(w) > 1 for k in range(8)}
        want = (len(words), sum(map(len, words)), sum(r.text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert tuple(r.stats[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_fit_has_the_least_determinant_and_ignores_outliers(spark):
    """Made-up points of two groups: one has a dense cloud of outliers, the other is small."""
    draw = np.random.default_rng(5)
    shape = np.array([[1, 0, 0, 0], [0.6, 2, 0, 0], [0, 0.5, 1.5, 0], [0.2, 0, 0, 0.7]])
    normal = draw.normal(size=(1600, 4)) @ shape.T
    cloud = draw.normal(size=(400, 4)) * 0.1 + 15
    rows = [(1, x.tolist()) for x in np.vstack([normal, cloud])] + [(2, x.tolist()) for x in normal[:10]]
    fits = {r.group: r for r in quality.robust_estimates(spark.createDataFrame(rows, "group long, x array<double>")).collect()}
    assert len(fits) == 2 and (fits[1].n, fits[2].n) == (2000, 10)
    assert np.abs([fits[1][f"m_{i}"] for i in range(4)]).max() < 0.3
    white = np.array([[fits[1][f"w_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
    assert (((normal @ white.T) ** 2).sum(1) < 25).mean() > 0.99 and (((cloud @ white.T) ** 2).sum(1) > 25).all()
    # No set of 1,500 points drawn at random, and refitted in numpy, has a smaller determinant.
    points = np.vstack([normal, cloud])
    core = points[draw.choice(2000, 1500, replace=False)]
    for _ in range(30):
        off = points - core.mean(0)
        core = points[np.argsort((off @ np.linalg.inv(np.cov(core.T)) * off).sum(1))[:1500]]
    other = np.cov(core.T, bias=True) * quality.CONSISTENCY + np.diag(quality.LEAST_SPREAD) ** 2
    assert fits[1].log_det < np.linalg.slogdet(other)[1] + 0.05


def test_small_groups_are_drawn_to_their_language(spark):
    """Made-up moments: a language far from all texts, with a large and a small source."""
    names = [f"m_{i}" for i in range(4)] + [f"s_{i}_{j}" for i in range(4) for j in range(i + 1)]
    fit = lambda group, n, mean: (group, n, *[mean] * 4, *[mean * mean + (i == j) for i in range(4) for j in range(i + 1)])
    fits = spark.createDataFrame([fit(0, 10**6, 0.0), fit(1, 10**6, 1.0), fit(2, 10**6, 2.0), fit(3, 1, 2.0)], f"group long, n long, {', '.join(f'{c} double' for c in names)}")
    parents = spark.createDataFrame([(0, None), (1, 0), (2, 1), (3, 1)], "group long, parent long")
    drawn = {r.group: r.m_0 for r in quality.drawn_to_parents(fits, parents, 200).collect()}
    assert set(drawn) == {2, 3} and drawn[2] == pytest.approx(2, abs=0.01) and drawn[3] == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("prior", [0.1, 3.0])
def test_gradient_of_the_corrected_risk(prior):
    """By finite differences; with the large prior the corrected term is negative, and its gradient reversed."""
    rng = np.random.default_rng(0)
    pf, pr, uf, ur = rng.integers(0, 4, 30), rng.integers(0, 10, 30), rng.integers(0, 4, 60), rng.integers(0, 20, 60)
    w = rng.normal(size=5)

    def scores(w):
        return np.bincount(pr, w[pf], minlength=10) + w[4], np.bincount(ur, w[uf], minlength=20) + w[4]

    def parts(w):
        zp, zu = scores(w)
        return prior * np.logaddexp(0, -zp).mean(), np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()

    sign = 1 if parts(w)[1] >= 0 else -1
    risk = lambda w: sum(parts(w)) if sign > 0 else -parts(w)[1]
    want = [(risk(w + d) - risk(w - d)) / 2e-6 for d in np.eye(5) * 1e-6]
    zp, zu = scores(w)
    assert sign == (1 if prior < 0.5 else -1)
    assert toxicity.nnpu_gradient((pf, pr, zp), (uf, ur, zu), 4, prior) == pytest.approx(want, abs=1e-6)


def test_toxicity_on_held_out_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    rows = scored.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect()
    hits = sum(r.toxic for r in rows if r.predicted)
    assert hits > 0.8 * sum(r.predicted for r in rows) and hits > 0.8 * sum(r.toxic for r in rows)


def test_page_layout(spark):
    page = "<title>t</title><p>a<p>b<ul><li>one<li>two</ul><table><tr><th>n<th>long<tr><td>1<td>&lt;2</table><i hidden>no</i><script>x</script>"
    assert html_text(page) == "a\n\nb\n\n- one\n- two\n\nn | long\n1 | <2"
    assert [html_text(h) for h in (None, "", "<", "<div" * 500, "<b>" * 5000 + "deep")][-1] == "deep"
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>x", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, ""), (2, "x")]


def test_cells_keep_their_blocks():
    inner = "<table><tr><td>1<td>2<tr><td>33<td>4</table>"
    page = f"<table><tr><td>top<td>r<tr><td><h1>T</h1><p>a<p>b<ul><li>x<li>y</ul>{inner}<td>side<tr><td>one<br>two<tr><td>foot<td>r</table>end"
    assert html_text(page) == "top  | r\n\nT\n\na\n\nb\n\n- x\n- y\n\n1  | 2\n33 | 4\n\nside\n\none\ntwo\n\nfoot | r\n\nend"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<b><p>one</b> two</p>three", "one two\n\nthree"),
        ("<span><p>one</span> two</p>", "one two"),
        ("<ol start=12345><li>a<li>b</ol><ol start=-2><li>x</ol>", "12345. a\n12346. b\n\n-2. x"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td colspan=2>g</table>", "a | b | c\n  | d | e\nf | g"),
        ("<div style='visibility:hidden'>no <span style='visibility:visible'>yes</span> no</div>", "yes"),
        (f"<table><tr><td>{'w' * 60}<td>x<tr><td>s<td>y</table>", f"{'w' * 60} | x\n{'s'.ljust(60)} | y"),
        ("<div>" * 5000 + "<ul><li>deep<li hidden>no</ul>", "- deep"),
    ],
)
def test_made_up_odd_pages(page, text):
    assert html_text(page) == text


def test_formulas_and_labels_of_drawings_are_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac12</annotation></semantics></math>"
    drawing = "<svg><title>t</title><defs><text>no</text></defs><desc/><style/><rect/><text>Jan</text><text>Feb</text><metadata>no</metadata></svg>"
    assert html_text(f"<p>If {formula}, see {drawing}.<p><desc>shown</desc>") == "If x=1 2, see Jan Feb .\n\nshown"


def test_pipeline_takes_odd_and_empty_tables(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    odd = docs.withColumns({"kept": F.lit("own"), "n_removed": F.lit(5), "n_chars": F.char_length("text").cast("long")})
    odd.write.parquet(f"{tmp_path}/odd/documents.parquet")
    given = {r.doc_id: r for r in odd.collect()}
    rows = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    # Short and repetitive texts go, as do copies; what stays keeps its columns.
    assert rows and {r.doc_id for r in rows} <= {4, 7, 8}
    assert all((r.kept, r.n_removed, r.stats, r.row, r.text) == ("own", 5, *(given[r.doc_id][c] for c in ("stats", "row", "text"))) for r in rows)


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    jobs = (exact_dedup.exact_duplicates, line_dedup.remove_boilerplate, suffix_dedup.remove_repeated_bytes, substring_dedup.remove_repeated_passages, simhash_dedup.near_duplicates, quality.judge_quality)
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    model = toxicity.train_toxicity(none, none.select("doc_id"), 0.1)
    assert toxicity.score_toxicity(none, model).count() == 0 and toxicity.score_toxicity(docs, model).where("score < 0.3").count() == len(ROWS)
