"""The web archive, conversation repair and word runs against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import conversation_repair, warc_archive, word_runs
from feedlens.llm.conversation_repair import Costs, Decoder

DATE = "2026-01-31T00:00:00Z"


def _archive(spark, folder, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string, copies int")
    warc_archive.write_archive(pages, folder, DATE)
    return warc_archive.read_archive(spark, folder)


def test_archive_returns_every_payload_and_stores_each_once(spark, scratch):
    # Made-up pages: copies, a null and an empty body, a repeated row, a missing key and url, clashing column names.
    rows = [(i, f"http://a/{i}", "<p>same</p>" if i % 3 else f"é{i}", "x", 1) for i in range(40)]
    rows += [(50, None, None, None, 2), (51, "u", "", None, 2), (52, "u", "", None, 2), (52, "u", "", None, 2), (None, "u", "ä", None, 3)]
    found = _archive(spark, f"{scratch}/a", rows)
    field = lambda name: warc_archive.header_field(F.col("header"), name)
    got = found.select("key", "payload", *(field(f"WARC-{n}").alias(n) for n in ("Type", "Refers-To", "Payload-Digest"))).collect()
    assert sorted((str(r.key), bytes(r.payload)) for r in got) == sorted((str(r[0]), (r[2] or "").encode()) for r in rows)
    holders = {}
    for key, _, html, *_ in rows:
        holders[html or ""] = max(holders.get(html or "", -1), -1 if key is None else key)
    for r in got:
        holder = holders[bytes(r.payload).decode()]
        assert r["Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
        if r.key == holder or r.key is None:
            assert (r.Type, r["Refers-To"]) == ("response", None)
        else:
            assert (r.Type, r["Refers-To"]) == ("revisit", f"<urn:record:{holder}>")
    stored = spark.read.parquet(f"{scratch}/a/payloads")
    assert stored.count() == stored.select("digest").distinct().count() == len(holders)


def test_archive_of_no_rows_is_empty(spark, scratch):
    assert _archive(spark, f"{scratch}/a", []).count() == 0


def test_damaged_payload_stops_the_reader(spark, scratch):
    _archive(spark, f"{scratch}/a", [(1, "u", "text", None, 1)])
    spark.read.parquet(f"{scratch}/a/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{scratch}/other")
    spark.read.parquet(f"{scratch}/other").write.mode("overwrite").parquet(f"{scratch}/a/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_archive(spark, f"{scratch}/a").collect()


def test_exported_files_hold_well_formed_records(spark, scratch):
    rows = [(i, f"http://a/{i}", "a\r\n\r\nb" if i < 5 else f"page {i}", None, 1) for i in range(12)]
    warc_archive.export_warc(_archive(spark, f"{scratch}/a", rows), f"{scratch}/files")
    seen = {}
    for path in glob.glob(f"{scratch}/files/*.gz"):
        rest = gzip.open(path).read()
        while rest:
            header, rest = rest.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            length = int(fields[b"Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
            seen[fields[b"WARC-Target-URI"].decode()] = fields[b"WARC-Type"], rest[:length].split(b"\r\n\r\n", 1)[1]
            rest = rest[length + 4 :]
    want = {url: (b"revisit", b"") if i < 4 else (b"response", html.encode()) for i, url, html, *_ in rows}
    assert seen == want


def _cheapest(turns, costs):
    """Tries all edits of (role, must go, truncated) turns; returns the least (cost, letters)."""
    begins = re.compile(r"s?(ua)*u?\Z")
    paths = {("", ""): 0}

    def with_insertions(paths):
        grown, last = dict(paths), paths
        for _ in range(2):
            last = {(out + r, kinds + "I"): cost + costs.insert for (out, kinds), cost in last.items() for r in "ua"}
            last = {path: cost for path, cost in last.items() if begins.match(path[0])}
            for path, cost in last.items():
                grown[path] = min(cost, grown.get(path, cost))
        return grown

    for role, must_go, truncated in turns:
        after = {}
        for (out, kinds), cost in with_insertions(paths).items():
            options = [(out, kinds + "D", costs.delete)]
            if not must_go:
                stays = costs.truncated * truncated
                options += [(out + role, kinds + "K", stays)] + [(out + r, kinds + "R", stays + costs.rerole) for r in "ua"]
            for out_after, kinds_after, extra in options:
                if begins.match(out_after):
                    path = out_after, kinds_after
                    after[path] = min(cost + extra, after.get(path, cost + extra))
        paths = after
    return min((cost, kinds) for (out, kinds), cost in with_insertions(paths).items() if re.match(r"(s?(ua)+)?\Z", out))


def _decode(turns, costs):
    decoder = Decoder(costs)
    edits = [e for turn in turns for e in decoder.add(turn[0], "text", *turn[1:])]
    cost, rest = decoder.finish()
    return cost, "".join(e.kind * e.times for e in edits + rest)


def test_decoder_finds_the_cheapest_edits():
    draw = random.Random(3)
    for _ in range(300):
        turns = [(draw.choice("suuaaax"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randint(0, 4))]
        for costs in (Costs(), Costs(insert=1), Costs(rerole=3, insert=1, truncated=0), Costs(delete=4, insert=3)):
            assert _decode(turns, costs) == _cheapest(turns, costs), (turns, costs)


def test_decoder_hands_out_edits_early():
    draw = random.Random(5)
    decoder, most, early = Decoder(), 0, 0
    for _ in range(20_000):
        early += sum(e.times for e in decoder.add(draw.choice("ua"), "text", draw.random() < 0.1, False))
        most = max(most, decoder.open)
    assert most < 200 and early > 19_000


def test_repaired_turns_and_their_summary(spark):
    # Made-up chat turns with faults, an unordered repeat, nulls and a conversation without an id.
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 4, "user", " "),
        (2, None, None, "What?"), (2, 1, "user", None), (None, 5, "user", "One."), (None, 6, "user", "Two."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("x"))
    found = {r.conv_id: r for r in conversation_repair.repair_summary(turns).collect()}
    text = "user:Hi.\nassistant:Yes."
    assert tuple(found[1])[1:] == (1, 1, 1, 0, 1, 4, "KKDD", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 1, 4, "DD", hashlib.sha256(b"").hexdigest())
    assert found[None].audit == "KR" and found[None].cost == 1
    kept = conversation_repair.repaired_turns(turns).where("conv_id is null").orderBy("place").collect()
    assert [(r.place, r.edit, r.role, r.text) for r in kept] == [(0, "K", "user", "One."), (1, "R", "assistant", "Two.")]
    assert conversation_repair.repair_summary(turns.limit(0)).count() == 0


def _all_runs(words, least):
    """Tries every period; the first one found for a stretch is its smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    draw = random.Random(1)
    for _ in range(1500):
        n, kinds, least = draw.randint(0, 60), draw.choice([1, 2, 3, 5, 20]), draw.choice([2, 5, 12])
        words = [draw.randrange(kinds) for _ in range(n)]
        if draw.random() < 0.5 and n > 4:
            start = draw.randrange(n)
            period = 1 + (n - start) // draw.randint(3, 10)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        hashes = np.array([hash(str(w)) for w in words], np.int64).view(np.uint64)
        assert word_runs.word_runs(hashes, least) == _all_runs(words, least), (words, least)


def test_runs_of_long_texts_and_collapsed_texts(spark):
    song = "la " * 100_000
    rows = [("a b c\n" * 5 + "d",), (song,), ("",), (None,), ("one two three",), (" é x " * 12,)]
    found = spark.createDataFrame(rows, "text string").select("text", word_runs.periodic_runs(F.col("text")).alias("f")).collect()
    got = {r.text: ([tuple(run) for run in r.f.runs], r.f.collapsed) for r in found}
    assert got["a b c\n" * 5 + "d"] == ([(0, 15, 3)], "a b c d")
    assert got[song] == ([(0, 100_000, 1)], "la")
    assert got[""] == got[None] == ([], "")
    assert got["one two three"] == ([], "one two three")
    assert got[rows[-1][0]] == ([(0, 12, 1)], "é x")
