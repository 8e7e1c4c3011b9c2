"""Embeddings, web pages, archives and shards against brute-force versions, on small made-up rows."""

import glob
import gzip
import math
import random
import time
import tracemalloc

import pytest
from pyspark.sql import functions as F

from basketlens.llm import archive_convert, lattice_dedup, shard_shuffle, template_extract


def test_embedding_links(spark, monkeypatch):
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    near = lambda c, by: [x + draw.gauss(0, by) for x in c]
    rows = [(i, near(centres[i % 12], 0.1), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 16, 0), (204, [math.nan] * 16, 0),
             (205, [None] * 16, 0), (206, rows[0][1], None), (207, [], 0), (208, [1.0, 2.0], 0), (209, [2.0, 4.0], 0)]
    usable = [r for r in rows if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    cosine = lambda a, b: math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)
    links = {r[0]: [o[0] for o in usable if r in usable and o[0] != r[0] and o[2] == r[2] and len(o[1]) == len(r[1])
                    and cosine(o[1], r[1]) >= 0.93] for r in rows}
    component = {i: i for i in links}
    for _ in rows:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    monkeypatch.setattr(lattice_dedup, "BLOCK", 5)
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")
    found = lattice_dedup.link_embeddings(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, len(links[i]), component[i]) for i in links}
    assert lattice_dedup.link_embeddings(table.limit(0)).count() == 0


def test_crowded_cells_find_the_same_links(spark, monkeypatch):
    draw = random.Random(6)
    rows = []
    for i in range(1500):  # pairs with a cosine of about 0.95, in cells with many others
        vector = [draw.gauss(0, 1) for _ in range(24)]
        rows += [(2 * i, vector, 0), (2 * i + 1, [x + draw.gauss(0, 0.32) for x in vector], 0)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int").cache()
    want = sorted(lattice_dedup.link_embeddings(table).collect())
    assert sum(r.n_links for r in want) > 2000
    monkeypatch.setattr(lattice_dedup, "CROWD", 2)
    assert sorted(lattice_dedup.link_embeddings(table).collect()) == want


def test_lattice_points_are_the_nearest():
    import numpy as np
    points = np.random.default_rng(4).normal(0, 2, (200, 8))
    near = lattice_dedup.nearest_lattice_points(points)
    around = near[:, None] + lattice_dedup._STEPS
    assert (((points - near) ** 2).sum(1)[:, None] <= ((points[:, None] - around) ** 2).sum(2) + 1e-9).all()


def test_shards(spark):
    rows = [(i, f"text {i}") for i in range(500)] + [(7, "same")] * 300 + [(None, None)] * 5
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = shard_shuffle.shard_documents(table, 7).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, p) for s in range(7) for p in range(len(found)) if p * 7 + s < len(rows)]
    assert sorted(found, key=str) == sorted(shard_shuffle.shard_documents(table.repartition(5), 7).collect(), key=str)
    assert shard_shuffle.shard_documents(table.limit(0)).count() == 0


def test_shards_are_written_with_all_columns(spark, scratch):
    rows = [(i % 90, f"text {i}", i) for i in range(100)] + [(7, "same", 7)] * 30 + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, extra int")
    shard_shuffle.write_shards(table, f"{scratch}/shards", 4)
    found = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, found.select(*table.columns).collect())) == sorted(map(str, table.collect()))
    for shard in range(4):
        files = sorted(glob.glob(f"{scratch}/shards/shard={shard}/*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(f).collect()]
        assert slots == list(range(len(slots))) and len(slots) in (32, 33)


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_shards_of_a_stored_table(spark, scratch, rows):
    table = spark.createDataFrame([(i % 90, f"text {i % 7}", "x") for i in range(rows)], "doc_id int, text string, shard string")
    table.repartition(5).write.parquet(f"{scratch}/table")
    found = shard_shuffle.write_shards(spark.read.parquet(f"{scratch}/table"), f"{scratch}/shards", 7).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted((r.doc_id, r.text) for r in table.collect())
    assert sorted((r.shard, r.slot) for r in found) == [(s, p) for s in range(7) for p in range(rows) if p * 7 + s < rows]
    for shard in {r.shard for r in found}:
        files = sorted(glob.glob(f"{scratch}/shards/shard={shard}/*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(f).collect()]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, rows):
    places = spark.range(rows).select(shard_shuffle.permuted(F.col("id"), rows).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><header>Site</header>"
            "<div class='links-{i}'><a href='a'>One thing</a> <a href='b'>another</a></div><div class=ad>Buy!</div>"
            "<article><header><h1>Title {i} &amp; more</h1></header><p>First <b>bold</b>\n words {i}.<p>Last &lt;one&gt; {i}.</p>"
            "<p>Printed from our site</p><div class='comments'>I agree</div><script>var x = '</p>';</script></article>"
            "<footer>&copy; us</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i=i)) for i in range(8)]
    rows += [(8, None, None), (9, "https://b.example/", "just text &eacute; <p>"), (10, "https://c.example/", page.format(i=10))]
    found = {r.page_id: r.text for r in template_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for i in range(8):  # the template's menu and its fixed line are gone too
        assert found[i] == f"Title {i} & more\nFirst bold words {i}.\nLast <one> {i}."
    assert found[8] == "" and found[9] == "just text é"
    assert found[10].startswith("One thing another\nTitle 10")  # one page doesn't show its template


@pytest.mark.parametrize("wrapper", ["<div class='content has-sidebar'>{}</div>", "<main class='no-comments'>{}</main>",
                                     "<form id=aspnetForm>{}</form>", "<form><article>{}</article></form>"])
def test_wrappers_named_like_boilerplate_keep_the_main_text(wrapper):
    inner = "<p>The first of two long paragraphs.<p>And the second one.<div class='sidebar'>Our ads</div>"
    blocks, _ = template_extract.read_page(f"<body><nav>Home</nav>{wrapper.format(inner)}<div class=related>More</div></body>")
    assert blocks == ["The first of two long paragraphs.", "And the second one."]


def main_text(page):
    return template_extract.read_page(page)[0]


def test_long_comments_under_a_short_article_are_left_out():
    comments = "<div class='comments-area'><article class=comment>" + "<p>I agree with all of this." * 20 + "</article></div>"
    assert main_text(f"<body><article><h1>Short</h1><p>Two words.</article>{comments}") == ["Short", "Two words."]
    assert main_text(f"<body><div class=text><p>Two words.</div>{comments}") == ["Two words."]


@pytest.mark.parametrize("part", ["<p class=advert>Buy!", "<p class='advert'>Buy!</p>", "<ul><li class=comment>No!<li>One item</ul>",
                                  "<table><tr><td class=sidebar>Links</td><td>One item</table>", "<h2 class=newsletter>Sign up</h2>"])
def test_small_named_parts(part):
    item = ["One item"] if "One item" in part else []
    assert main_text(f"<body><article><p>Before.{part}<p>After.</article>") == ["Before.", *item, "After."]


@pytest.mark.parametrize("pages", [6, 8])
def test_headings_that_many_articles_share(spark, pages):
    heading = "<h2>Ingredients</h2>"
    page = "<body><nav>Home</nav><article><h1>Dish {0}</h1>{1}<p>Take {0} eggs.</article><div>All rights reserved</div>"
    rows = [(i, "https://a.example/", page.format(i, heading if i < pages else "")) for i in range(8)]
    found = template_extract.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Dish {i}\n" + "Ingredients\n" * (i < pages) + f"Take {i} eggs." for i in range(8)}


@pytest.mark.parametrize("broken", ["<a ", "<a href='", '<p class="x', "<!", "</", "<", "<!--", "<script>"])
def test_malformed_pages_take_no_longer(broken):
    start = time.process_time()
    assert main_text("<p>Fine." + broken * (1_000_000 // len(broken)))[0].startswith("Fine.")
    assert time.process_time() - start < 5


def test_templates_of_pages_of_several_kinds(spark):
    body = "<body><div class=text><p>Story {0} begins.<p>Story {0} ends.{1}</div>{2}<div class=bottom>Printed from our site</div></body>"
    extra = "<div class=offer>Only on some pages</div>"
    pages = [body.format(f"number {i}", "<p>To be continued" if i < 6 else "", extra if i % 2 else "") for i in range(14)]
    pages += [None, "", "<body><p>Moved</body>", *["<body><div class=text><p>A copied page.<p>It stays.</div></body>"] * 6]
    rows = [(i, "https://a.example/", page) for i, page in enumerate(pages)]
    rows += [(100 + i, "https://copies.example/", pages[0]) for i in range(6)]
    found = {r.page_id: r.text for r in template_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(14)] == [f"Story number {i} begins.\nStory number {i} ends." for i in range(14)]
    assert [found[i] for i in range(14, 23)] == ["", "", "Moved"] + ["A copied page.\nIt stays."] * 6
    assert {found[i] for i in range(100, 106)} == {
        "Story number 0 begins.\nStory number 0 ends.\nTo be continued\nPrinted from our site"}


def test_archives_are_read_record_by_record():
    payload = b"made up\n" * 125_000
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2001-02-03T04:05:06Z\r\n"
              b"WARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
              % (archive_convert.digest(payload).encode(), len(payload), payload))
    tracemalloc.start()
    assert sum(r["payload_bytes"] for r in archive_convert.parse_warc(gzip.compress(record) * 100)) == 100 * len(payload)
    assert tracemalloc.get_traced_memory()[1] < 10_000_000  # of 100 MB
    tracemalloc.stop()
    for size in (30, len(record) - 10):  # cut within the header or the payload
        with pytest.raises(ValueError, match="within a record"):
            list(archive_convert.parse_warc(record[:size]))


def test_archives_round_trip(spark, scratch):
    import os
    os.makedirs(f"{scratch}/arc")
    payloads = [b"", b"one", b"one", b"\xff\xfe not text \r\n\r\n WARC/1.0", b"one", b""]
    for version, name in ((1, "old.arc"), (2, "new.arc.gz")):
        fields = archive_convert.ARC_FIELDS[b"%d" % version].encode()
        more = b" 200 - - 0 made-up.arc" if version == 2 else b""
        about = b"%d 0 made-up\n%s\n" % (version, fields)
        arc = b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (more, len(about), about)
        for i, payload in enumerate(payloads):
            block = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n%s" % (10 * version + i, payload)
            arc += b"http://a.example/a b 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (more, len(block), block)
        with open(f"{scratch}/arc/{name}", "wb") as file:
            file.write(gzip.compress(arc) if version == 2 else arc)
    records = archive_convert.read_arc(spark, f"{scratch}/arc")
    number = F.regexp_extract(F.col("http_header").cast("string"), r"X-Number: (\d+)", 1).cast("int")
    archive_convert.write_warc(records, f"{scratch}/warc", number)
    found = {r.number: r for r in archive_convert.read_warc(spark, f"{scratch}/warc").withColumn("number", number).collect()}
    assert len(found) == 12
    for n, r in found.items():
        payload = payloads[n % 10]
        original = max(20 + i for i, p in enumerate(payloads) if p == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archive_convert.digest(payload))
        assert (r.url, r.archived_at) == ("http://a.example/a b", "2001-02-03T04:05:06Z")
        if n == original:
            assert (r.record_type, bytes(r.payload), r.refers_to) == ("response", payload, None)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("revisit", None, found[original].record_id)
