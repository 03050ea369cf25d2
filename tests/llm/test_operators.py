"""Each operator against a plain version of itself, on small made-up rows and odd ones."""

import collections
import gzip
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meshlake.llm import (decontaminate, html_text, license_scan, license_texts, ngram_join, piece_bpe, quality,
                          token_store, toxicity, vector_search, web_archive)

ODD = [None, "", " \n\t", "x", "ß É 中文 😀", "one two three four", "a " * 30_000, "tie tie tie", "tie tie tie", "\x00\x1c\x85 s's"]


def docs_of(spark, texts):
    """Documents with further columns, some named like those that the operators make."""
    rows = [(k, text, "en", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long")


def near_texts(seed=3):
    draw = random.Random(seed)
    base = [[draw.choice("abcdefghij") * draw.randint(1, 9) for _ in range(n)] for n in (6, 40, 120, 120)]
    texts = []
    for _ in range(160):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = str(draw.random())
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [ngram_join.COMPARE_BLOCK, 200], ids=["small groups", "groups of many blocks"])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "COMPARE_BLOCK", block)
    texts = near_texts() + ODD
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {k: (len(x), root[k]) for k, x in enumerate(sets)}
    assert len(set(root)) < len(texts) - 20


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(docs_of(spark, [])).isEmpty()
    without_id = docs_of(spark, ["a b", None]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.component_id for r in ngram_join.near_duplicates(without_id).collect()] == [None, None]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(7, a), (3, a), (3, a), (7, b), (3, c), (9, f"{c} end"), (9, None), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(3, a), (7, b), (3, c), (9, None), (None, a)])


def test_contamination(spark):
    # Made-up benchmark items: one long, one short, ones without words, id or text.
    long = " ".join(f"w{k}" for k in range(20))
    items = [(1, long), (2, "Short item"), (3, "--"), (None, "lost"), (4, None), (10, "short ITEM")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"x {long} y", " ".join(long.split()[:12]), "a short; item b", "plain", "v " * 100 + "short item", *ODD]
    for size in (decontaminate.PART_BYTES, 40):
        found, hits = decontaminate.benchmark_hits(docs_of(spark, texts), bench, part_bytes=size)
        got = found.select(decontaminate.hit_words(hits).alias("n"), hits["items"].alias("i")).collect()
        assert [(r.n, r.i) for r in got[:5]] == [(20, ["1"]), (0, []), (2, ["10", "2"]), (0, []), (2, ["10", "2"])]
        assert not any(r.n for r in got[5:])
    docs = docs_of(spark, texts)
    assert {r.doc_id for r in docs.join(decontaminate.decontaminate(docs, bench), "doc_id", "left_anti").collect()} == {0, 2}
    cut = decontaminate.decontaminate(docs, bench, "passages").orderBy("doc_id").collect()
    assert cut[0].text == "x y" and cut[2].text == "a b" and cut[4].text == texts[4] and cut[5].text is None
    assert decontaminate.contamination_report(docs, bench.limit(0)).where("contaminated").isEmpty()


def test_bpe_equals_reference_libraries(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = piece_bpe.read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    usual = tiktoken.Encoding("test", pat_str=piece_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    texts = ["".join(draw.choices(" \n\t's12²aéß中<|>._\x1c　", k=50)) for _ in range(200)] + ODD
    docs = docs_of(spark, texts).withColumn("ids", piece_bpe.encode_column("text", ranks))
    rows = docs.withColumn("back", piece_bpe.decode_column("ids", ranks)).orderBy("doc_id").collect()
    for row in rows:
        assert row.ids == usual.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_token_codes_give_any_token():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 1 << 32, 3_000) >> draw.integers(0, 32, 3_000)
    codes = token_store.Codes(token_store.pack(ids))
    assert len(codes) == len(ids) and all(codes[k] == ids[k] for k in range(0, 3_000, 7))
    assert (codes.slice(513, 2_900) == ids[513:2_900]).all() and not len(codes.slice(5, 5))
    assert not len(token_store.Codes(token_store.pack(ids[:0])))


def test_token_files(spark, tmp_path):
    import zlib

    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        tokenizer = file.read()
    usual = Tokenizer.from_str(tokenizer)
    usual.encode_special_tokens = True
    texts = [*ODD, "<|endoftext|> and  more\n\n text"] * 3
    token_store.write_tokens(docs_of(spark, texts).repartition(5), tokenizer, str(tmp_path / "ids"), 2, segment=200)
    start = 0
    for row in token_store.token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*usual.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_maximal_segments_equal_definition():
    """Split at the best segment, then go on left and right of it."""

    def plain(scores, shift=0):
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*plain(scores[:a], shift), (a + shift, b + shift), *plain(scores[b:], b + shift)]

    draw = random.Random(9)
    for _ in range(150):
        scores = [draw.choice([-3.25, -1.5, -0.7, 0.9, 2.1, 4.03]) + draw.random() / 100 for _ in range(draw.randint(0, 14))]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(scores))] == plain(scores)


def labelled(spark, bad, is_bad=lambda k: k % 3 == 0):
    """Made-up documents, every third (or those of ``is_bad``) with some of the words in ``bad``."""
    draw = random.Random(2)
    texts = []
    for k in range(600):
        words = [draw.choice("lorem ipsum dolor sit amet elit sed do tempor magna".split()) for _ in range(60)]
        for at in draw.sample(range(60), 20 if is_bad(k) else 0):
            words[at] = draw.choice(bad)
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(k, int(is_bad(k)), int(not is_bad(k))) for k in range(400)], "doc_id long, toxic int, quality int")
    return docs_of(spark, texts), labels


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_held_out_documents(spark, kind):
    docs, labels = labelled(spark, ["vile", "nasty"] if kind == "toxicity" else ["%%%", "@#!"])
    module = toxicity if kind == "toxicity" else quality
    score = getattr(module, kind)("text", module.train(docs, labels))["score"]
    bad = {r.doc_id for r in docs.where((score >= 0.5) if kind == "toxicity" else (score < 0.5)).where("doc_id >= 400").collect()}
    assert len(bad ^ {k for k in range(400, 600) if k % 3 == 0}) <= 4
    untrained = module.train(docs, labels.limit(0))
    odd = docs_of(spark, ODD).select(getattr(module, kind)("text", untrained)["score"].alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd)


@pytest.mark.parametrize("clean_every", [2, 3, 8])
def test_toxicity_with_mostly_toxic_labels(spark, clean_every):
    docs, labels = labelled(spark, ["vile", "nasty"], lambda k: k % clean_every > 0)
    score = toxicity.toxicity("text", toxicity.train(docs, labels))["score"]
    toxic = {r.doc_id for r in docs.where(score >= 0.5).where("doc_id >= 400").collect()}
    assert len(toxic ^ {k for k in range(400, 600) if k % clean_every}) <= 4


def test_main_text(spark):
    # A made-up page with an unclosed paragraph, a stray tag and a cut end.
    page = """<html><head><title>T</title><script>var t = "</p>";</script></head><body class="notice">
    <nav><a href=/>Home</a></nav><div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header>
    <p>Some&nbsp; <a href=x>linked</a> text<p>Short.</div><aside>side</aside>
    <section class="comments"><article>troll</article></section></article><form>mail</form><footer>end</foot"""
    long = "word " * 60
    bare = f"<div>{long}</div><div><a href=a>more</a></div><div>{long}</div><div>tail</div>"
    texts = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, bare)], "k int, html string")
    got = [r.t for r in texts.orderBy("k").select(html_text.main_text("html").alias("t")).collect()]
    assert got == ["Title & more\nSome linked text\nShort.", "", "", f"{long.strip()}\n{long.strip()}"]


def read_page(html):
    tree = html_text.learn_tree(html_text.LABELLED_BLOCKS)
    return [b.text for b in html_text.main_blocks(html_text.blocks(html), tree)]


LINES = [" ".join(f"{word}{k}" for k in range(25)) for word in ("river", "valley", "harbour")]
OTHER = " ".join(f"other{k}" for k in range(25))


@pytest.mark.parametrize("part", [
    "<div class=notice>{}</div>", "<form action='/x'><p>{}</p></form>", '<div class="ad-slot">{}</div>',
    '<ol class="comment-list"><li>{}<li>{}<li>{}<li>{}</ol>', '<div id="disqus_thread"><p>{}</p></div>',
    '<section class="user-comments"><p>{}</p></section>', "<div class=sidebar><p>{}</p></div>"])
@pytest.mark.parametrize("around", ["article", "div"])
def test_long_parts_beside_the_story_are_left_out(around, part):
    page = "<{0}><p>{1}</p><p>{2}</p>{4}<p>{3}</p></{0}>".format(around, *LINES, part.replace("{}", OTHER))
    assert read_page(page) == LINES
    outside = "<{0}><p>{1}</p><p>{2}</p><p>{3}</p></{0}>{4}".format(around, *LINES, part.replace("{}", OTHER))
    assert read_page(outside) == LINES


def test_adverts_within_a_line_are_left_out():
    page = "<article><p>One <span class=ad>buy <span>now</span> here</span>two</p><p>three</p></article>"
    assert read_page(page) == ["One two", "three"]


def test_quotes_in_unquoted_attributes_are_ordinary():
    page = f"<article><p title=it's>{LINES[0]}</p><p data-x='a>b' class=\"c>d\">Tom's {LINES[1]}</p></article>"
    assert read_page(page) == [LINES[0], f"Tom's {LINES[1]}"]


def test_names_that_only_tell_of_comments_or_adverts_keep_the_story():
    page = '<div class="comments-open has-ads"><article class="post tag-ads comments-closed"><p>{}</p></article></div>'
    assert read_page(page.format(LINES[0])) == [LINES[0]]



STORY = " ".join(["word"] * 60)


@pytest.mark.parametrize("page", [
    "<main class='has-sidebar'>{}</main>",
    "<div id=page class='no-sidebar'><article>{}</article></div>",
    "<article class='post tag-search'>{}</article>",
    "<article class='post search'>{}</article>",
    "<form id=all><div class=login><article>{}</article></div></form>",
    "<div class=search>{}</div>",
    "<p>Other text of the page that is not in it.</p><div class=notice>{}</div>",
])
def test_wrappers_keep_their_article(page):
    page = f"<nav><a href=/>Home</a></nav>{page.format(f'<p>Short one.</p><p>{STORY}</p>')}<div class=ad><article>Buy</article></div>"
    assert read_page(page)[-2:] == ["Short one.", STORY]


def test_story_beside_teasers():
    teaser = "<article><a href=/x>Other story</a><p>What it says</p><a href=/x>more</a></article>"
    assert read_page(f"<div><p>{STORY}</p><p>He left.</p><p>{STORY}</p></div>{teaser * 5}") == [STORY, "He left.", STORY]
    assert read_page(f"<article><p>{STORY}</p></article><div>Some text</div>") == [STORY]


def test_short_text_without_marks():
    lines = ["A title", '"Where to?" she asked.', '"Home."', "Milk", "Two eggs", "So they went home."]
    links = "<p><a href=/a>One</a></p><p>Label</p><p><a href=/b>Two</a></p>"
    assert read_page(links + "".join(f"<p>{x}</p>" for x in lines) + links) == lines


def test_licenses(spark):
    mit = license_texts.LICENSES["MIT"]
    texts = [mit, "Copyright (c) 2020 Someone\n\n" + mit.split("\n", 1)[1].upper().replace("\n", "\r\n"),
             mit.replace("sublicense", "sub-licence"), f"{mit} and more", "MIT License", *ODD]
    found = {r.doc_id: r.license for r in license_scan.find_licenses(docs_of(spark, texts)).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: "MIT"}


def test_long_licenses(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [license_texts.LICENSES[name] for name in names]
    terms = [t.split("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS\n" for t in texts[:4]]
    moved = re.sub(r"51 Franklin.*", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", texts[1])
    rows = license_scan.find_licenses(docs_of(spark, [*texts, *terms, moved, texts[0][:5000]])).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate([*names, *names[:4], "GPL-2.0"]))


def test_archive_derivatives(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>A &amp; B</title><p>Hi <a href='/x'>there</a>"
    source = web_archive.Record(
        [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"),
         ("Content-Length", str(len(block)))], block)
    data = web_archive.serialise(source)
    other = data.replace(b"response", b"request")
    rows = spark.createDataFrame([(x,) for x in (data, None, b"", data[:-40], other)], "record binary")
    found = [web_archive.parse_record(bytes(r.record)) for r in web_archive.archive_derivatives(rows).collect()]
    assert [r.get("warc-type") for r in found] == ["metadata", "conversion"]
    assert {r.get("WARC-Refers-To") for r in found} == {"<urn:uuid:1>"}
    assert found[1].block == b"Hi there" and b'"links": ["/x"]' in found[0].block and b"A & B" in found[0].block
    assert all(r.get("WARC-Block-Digest") == web_archive.digest(r.block) for r in found)


def test_encoded_responses():
    page = ("<title>T</title><p>" + "Some text. " * 500).encode()
    bare = zlib.compressobj(wbits=-15)
    raw = bare.compress(page) + bare.flush()
    zipped = gzip.compress(page)

    def chunked(data):
        return b"".join(b"%X;x=1\r\n%b\r\n" % (len(c), c) for c in (data[:7], data[7:])) + b"0\r\n\r\n"

    def text(headers, payload):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n" + payload
        return web_archive.derive(web_archive.Record([], block))[1].block.decode()

    whole = ("Some text. " * 500).strip()
    chunks, gz, deflate = b"Transfer-Encoding: chunked\r\n", b"Content-Encoding: gzip\r\n", b"content-encoding: deflate\r\n"
    for headers, payload in [
        (chunks, chunked(page)), (gz, zipped), (deflate, zlib.compress(page)), (deflate, raw), (chunks + gz, chunked(zipped)),
        (gz, gzip.compress(page[:90]) + gzip.compress(page[90:])), (b"Transfer-Encoding: gzip, chunked\r\n", chunked(zipped)),
        (chunks + gz, page), (b"Content-Encoding: br\r\n", page), (gz, zipped[:-8]),
    ]:
        assert text(headers, payload) == whole
    assert text(b"Content-Encoding: br\r\n", bytes(range(256))) == text(gz, gzip.compress(b"")) == ""


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(size=(300, 8)), np.ones((60, 8))]).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    rows += [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [1.0, None] * 4, "x"), (904, [1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=5, recall=1).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q in range(0, 360, 20):
        scores = (x.astype(float) * x[q]).sum(1)
        assert got[q] == [k for k in np.lexsort((np.arange(360), -scores)) if k != q][:5]
    assert set(got) == set(range(0, 360, 20))
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).isEmpty()


@pytest.mark.parametrize("spread, most", [(0.3, 0.2), (100.0, 0.8)], ids=["clusters", "no clusters"])
def test_index_finds_nine_in_ten_neighbours(spark, spread, most):
    draw = np.random.default_rng(6)
    x = (draw.normal(size=(50, 16))[draw.integers(50, size=4000)] + spread * draw.normal(size=(4000, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = collections.defaultdict(set)
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 4000, 20):
        scores = x.astype(float) @ x[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    assert {len(ids) for ids in found.values()} == {20} and hits >= 0.9 * 20 * 200
    books = tuple(vector_search._codebook(half.astype(float), 22, 1) for half in np.split(x, 2, axis=1))
    assert vector_search.share_to_visit(x.astype(float), books, 20, 0.95) < most
