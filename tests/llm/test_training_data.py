"""The training-data operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightaudit.llm import backoff, credentials, decontaminate, jaccard, near_vectors, pages, pieces, quality, repeated_lines, toxicity
from nightaudit.operators.components import connected_components

WORDS = [f"w{k}" for k in range(400)]
DOC = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in zip(ids, texts)], DOC)


ODD = [None, "", " \n ", "one", "x" * 5000, "a b c d", "a b c d", "　▁ \U0001f600 é"]


def smallest_reachable(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (5, 4)]
    rows = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(rows).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200}
    assert connected_components(rows.limit(0)).count() == 0


def near_copies():
    """Texts with copies, and copies of copies with ever more words changed."""
    texts = list(ODD)
    for family in range(6):
        base = made_up(family, 120).split()
        for copy in range(14):
            rng = random.Random(100 * family + copy)
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [3_000_000, 400])  # the second cuts every family into blocks
def test_similar_documents_match_all_pairs(spark, block):
    texts = near_copies()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = table(spark, texts)
    got = jaccard.similar_documents(docs.union(docs.where("doc_id = 20")), block_postings=block).collect()
    assert len(got) == len(texts) + 1
    n_links = [0] * len(sets)
    for a, b in links:  # document 20 is there twice
        n_links[a] += 1 + (b == 20)
        n_links[b] += 1 + (a == 20)
    n_links[20] += 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == dict(
        enumerate(zip(map(len, sets), smallest_reachable(len(sets), links), n_links)))
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
    lonely = jaccard.similar_documents(table(spark, ["a b", "a b"], [None, 4])).collect()
    assert {(r.doc_id, r.component_id, r.n_links) for r in lonely} == {(None, None, 0), (4, 4, 0)}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 48))
    vectors = [c + rng.normal(size=48) * 0.09 for c in centres for _ in range(12)]
    vectors += [vectors[3] * 2, vectors[3].copy(), vectors[3].copy()]
    rows = [(k, [float(x) for x in v], k % 12 // 6) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 48, 1), (903, [float("nan")] * 48, 1), (904, rows[0][1], None), (905, [None, 1.0], 1)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    label = smallest_reachable(len(rows), np.argwhere(linked).tolist())
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for size in (4096, 5):  # the second cuts every bucket into pieces
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(frame, bucket_rows=size).collect()}
        assert {k: got[k] for k in range(len(rows))} == {k: (int(linked[k].sum()) - 1, label[k], label[k] == k) for k in range(len(rows))}
        assert all(got[k] == (0, k, True) for k in range(900, 906))


def test_items_are_found_and_cut_out(spark):
    items = [made_up(900 + k, 10 + 3 * k) for k in range(8)] + ["short item here", "here", None, "", "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1"]
    texts = [*ODD, items[3], "start " + items[2].upper() + " end " + items[5][:60], "A short, item-here!", made_up(1, 60) + "\n" + items[6] + " tail " + made_up(2, 60), "w1 " * 30]
    item_rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        words = decontaminate.words_of((text or "").encode())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    for block in (1_000_000, 30):  # the second needs several passes
        got = {r.doc_id: r for r in decontaminate.find_items(table(spark, texts), item_rows, block_words=block).collect()}
        for k, text in enumerate(texts):
            words, hit, found = decontaminate.words_of((text or "").encode()), set(), set()
            for start in range(len(words)):
                for end in range(start + 1, min(len(words), start + 10) + 1):
                    if owners := windows.get(tuple(words[start:end])):
                        hit |= set(range(start, end))
                        found |= owners
            assert (got[k].n_words, sum(h.end - h.start for h in got[k].hits), got[k]["items"]) == (len(words), len(hit), sorted(found))
    left = {r.doc_id: r.text for r in decontaminate.remove_items(table(spark, texts), item_rows).collect()}
    assert left[11] == made_up(1, 60) + "\n tail " + made_up(2, 60) and left[0] is None and left[4] == texts[4]
    assert 8 not in left and 12 not in left


def test_later_passages_go_and_the_first_stays(spark):
    passage = made_up(50, 80)
    texts = [*ODD, made_up(1, 50) + " " + passage + " " + made_up(2, 50), made_up(3, 50) + "\n" + passage + "\n" + made_up(4, 50), made_up(5, 90),
             made_up(6, 20) + "\nAll rights reserved.", made_up(7, 20) + "\nAll rights reserved."]
    docs = table(spark, texts)
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {k for k, text in enumerate(texts) if got[k] != text} == {9}
    assert got[9].startswith(made_up(3, 50)) and got[9].endswith(made_up(4, 50))
    assert len(got[9].split()) < 100 + 25
    assert repeated_lines.remove_repeated_lines(docs.union(docs)).join(docs, ["doc_id"]).count() == 2 * len(texts)
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_every_passage_of_fifty_words_is_found_inside_paragraphs(spark):
    texts = [f"{made_up(1000 * side + k, 30 + k % 7)} {made_up(9000 + k, 50)} {made_up(5000 * side + k, 30)}" for side in (3, 4) for k in range(150)]
    got = {r.doc_id: len(r.text.split()) for r in repeated_lines.remove_repeated_lines(table(spark, texts)).collect()}
    cut = [len(text.split()) - got[k] for k, text in enumerate(texts)]
    assert not any(cut[:150]) and all(21 <= n <= 50 for n in cut[150:])


def test_backoff_scores_match_counting(spark):
    texts = [*ODD, *(made_up(k, 60 + k) for k in range(12)), "the cat sat", "The cat sat down"]
    words = [(text or "").encode().lower().split() for text in texts]
    counts = collections.Counter(tuple(w[k:k + n]) for w in words for n in (1, 2, 3) for k in range(len(w) - n + 1))
    total = sum(map(len, words))

    def score(gram):
        if len(gram) == 1:
            return math.log10(counts[gram] / total)
        return math.log10(counts[gram] / counts[gram[:-1]]) if counts[gram] > 1 else math.log10(0.4) + score(gram[1:])

    got = {r.doc_id: r for r in backoff.score_documents(table(spark, texts)).collect()}
    for k, own in enumerate(words):
        want = sum(score(tuple(own[max(0, j - 2):j + 1])) for j in range(len(own)))
        assert got[k].log10_score == pytest.approx(want) and got[k].n_words == len(own)
    assert got[0].mean_log10 is None


def test_pieces_match_the_library_and_cover_the_text(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as formats

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        plain = file.read()
    mapped = formats.ModelProto.FromString(plain)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    mapped.normalizer_spec.precompiled_charsmap = formats.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    texts = [*ODD, "  two  spaces ", "tab\tand\r\nbreak", "ﬁ ① Ａ 日本", "<s> </s>", "no\u0000thing", "x1234,5.6%", "cafés " * 40]
    for model in (plain, mapped.SerializeToString()):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        got = pieces.decode_ids(pieces.encode_texts(table(spark, texts), model), model).collect()
        for row in got:
            text = texts[row.doc_id] or ""
            assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
            assert row.ends == sorted(row.ends) and (not row.ids or row.ends[-1] == len(text.encode()))
            if model is plain:
                assert row.decoded == text.replace("▁", " ")
    proto = library.encode("ﬁn ①", return_type="proto")
    assert pieces.PieceModel(model).encode("ﬁn ①")[1].tolist() == [p.end for p in proto.pieces]


def test_credentials(spark):
    # None of these is a real credential; all are made up for the test.
    key, token = "AKIA" + "ABCDEFGH12345678", "Zx9" + "kQ7vB2nM4pL8sT6w"
    texts = [f'Password = "hunter22" {key}', "password: abc", f"host https://db.example.com then {token}", f"only {token}", "see https://example.com",
             "0123456789abcdef01234567", f"{key} {'far ' * 100}{token}", None, ""]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.credentials] for r in credentials.find_credentials(table(spark, texts)).collect()}
    assert got[0] == [("assign", 0, 20), ("access", 22, 42)]
    assert got[1] == got[3] == got[4] == got[7] == got[8] == []
    assert [k for k, *_ in got[2]] == ["endpoint", "opaque"] and got[5] == [("hex", 0, 24)] and [k for k, *_ in got[6]] == ["access"]


def test_classifiers_on_held_out_texts(spark):
    rude = ["vilewort", "grubface"]  # made-up insults, with made-up endings
    rng, texts, labels = random.Random(3), [], []
    for k in range(400):
        words, bad = made_up(2000 + k, 40).split(), k % 4 == 0
        if bad:
            words[rng.randrange(40)] = rng.choice(rude) + rng.choice(["", "en", "s", f"x{k}"])
        poor = k % 5 == 0
        texts.append(" ".join(w.upper() + "!!" for w in words) if poor else " ".join(words))
        labels.append((k, int(bad), 0 if poor else 2 - bad))
    docs = table(spark, [*texts, *ODD])
    known = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, toxic int, grade int")
    train = known.where("doc_id % 3 <> 1 or doc_id is null")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train)).collect()}
    graded = {r.doc_id: r for r in quality.grade_documents(docs, quality.fit_quality(docs, train)).collect()}
    held = [row for row in labels if row[0] % 3 == 1]
    assert sum(scored[k].toxic == bool(bad) for k, bad, _ in held) >= 0.95 * len(held)
    assert sum(graded[k].keep == (grade > 0) for k, _, grade in held) >= 0.95 * len(held)
    assert len(scored) == len(graded) == len(texts) + len(ODD) and all(0 <= r.toxicity <= 1 for r in scored.values())
    empty = toxicity.fit_toxicity(docs, train.limit(0))
    assert toxicity.score_toxicity(docs.drop("lang"), empty).where("toxic").count() == 0


def test_pages_lose_their_template_and_keep_the_article(spark):
    box = "<div><div>Follow this made-up site</div></div>"
    plain = [(k, f"http://a.example/{k}", f"<body>{box}<p>Page {k} &amp; more<br>text<p>Second <b>part</b> {k}</body>") for k in range(6)]
    article = (10, "http://b.example/x", "<nav><li>Menu</nav><div class='ad top'>Buy</div><article><h1>Title</h1><p>Body"
               "<aside>Side</aside><script>x('</p>')</script></article><footer>End</footer>")
    rows = [*plain, article, (11, None, None), (12, "http://c.example", ""), (13, "http://d.example", f"{box}<p>Rare</p><p class=comments>Me too</p><a href='"), (None, None, "<p>x")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Page {k} & more text\n\nSecond part {k}" for k in range(6))
    assert got[10] == "Title\n\nBody" and got[11] == got[12] == "" and got[13] == "Follow this made-up site\n\nRare" and got[None] == "x"


def test_thresholds_come_from_all_labelled_documents(spark):
    texts = [made_up(k, 20) + " vilewort" * (k % 2) for k in range(600)]  # a made-up insult
    docs = table(spark, texts).withColumn("lang", F.expr("if(doc_id % 100 < 2, 'rare', 'common')"))
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    model = toxicity.fit_toxicity(docs, labels, per_value=30)
    assert set(model["thresholds"]) == {"rare", "common"}
    scored = toxicity.score_toxicity(docs, model).where("lang = 'rare'").collect()
    assert len(scored) == 12 and all(r.toxic == (r.doc_id % 2 == 1) for r in scored)


def test_copies_of_a_page_keep_their_text(spark):
    wrapped = "<body><div id=page><div>Made-up site</div><article><p>One</p><p>Two</p></article></div></body>"
    plain = "<body><div id=page><p>Three</p><p>Four</p></div></body>"
    rows = [(k, f"http://{host}.example/{k % 4}", source) for host, source in (("a", wrapped), ("b", plain)) for k in range(8)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).groupBy("text").count().collect()
    assert {r.text: r["count"] for r in got} == {"One\n\nTwo": 8, "Three\n\nFour": 8}


def test_ordinary_labels_in_an_article_keep_their_text():
    source = ("<body class='has-sidebar'><div class='top-menu'>Menu</div><article><h2 id='related-work'>A</h2><h2 id=search>B</h2>"
              "<section id='search-algorithms'><p>C</p></section><p class='ad-hoc'>D</p><div class='wide ad'>Buy</div><div id=comments>Me too</div></article>")
    assert [text for text, main in zip(*pages.read_page(source)[:2]) if main] == ["A", "B", "C", "D"]


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    import corpus_pipeline

    copied, other, alone = made_up(1, 60), made_up(2, 60), made_up(3, 60)
    rows = [(7, copied), (3, copied), (3, copied), (None, copied + " end"), (5, copied), (5, alone), (None, other), (None, other), (8, None), (9, None)]
    docs = table(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(3, copied), (5, alone), (None, other), (8, None), (9, None)], key=str)


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = before = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == before.columns and docs.where("n_chars <> length(text)").count() == 0
    assert 0.5 * before.count() < docs.count() < before.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).where("size(ids) > 0").count() == docs.where("length(text) > 0").count()
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count()


def test_deep_pages_take_time_by_their_length(spark):
    deep = "<body>" + "<div>a" * 150_000
    began = time.monotonic()
    texts, main, subtrees = pages.read_page(deep)
    assert len(texts) == len(subtrees) == 150_000 and all(main)
    assert time.monotonic() - began < 20
    rows = [(k, f"http://made.up/{k}", f"<body><p>Own {k}</p>" + "<div>b" * 2_000) for k in range(6)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Own {k}" for k in range(6)}


def test_pages_with_odd_rows(spark):
    schema = "page_id long, url string, html string, host string, key string, blocks string"
    rows = [(1, None, None, "x", "y", "z"), (1, None, None, "x", "y", "z"), (None, "no url", "<p>A &amp; B", None, None, None), (2, "", "", "", "", "")]
    found = pages.main_text(spark.createDataFrame(rows, schema))
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, "A & B"), (1, ""), (1, ""), (2, "")]
    assert pages.main_text(spark.createDataFrame([], schema)).collect() == []
