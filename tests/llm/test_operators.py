"""Training-data operators against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash

from vaultlens.llm import (components, decontaminate, hashing, language_id, mixing, neighbours, pii, repeated_bytes, repeated_passages,
                           simhash, url_filter, web_archive)


def _texts(seed: int, count: int = 60) -> list[str | None]:
    """Invented prose with copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(45)
    rows = [prose(draw.randint(1, 120)) for _ in range(count)]
    rows += [f"{prose(15)} {passage}\t{prose(9)}" for _ in range(8)] + [rows[3], rows[3], passage + " " + passage, "same " * 70]
    return [*rows, None, "", " \n", "x", "y" * 500, "y" * 130 + "z"]


def _frame(spark, texts):
    """Rows with extra columns whose names operators also use."""
    extra = ("key", "_key", "_cuts", "_found", "_row", "copies", "tokens", "start", "kind", "fingerprint", "words")
    return spark.createDataFrame([(i, t, *extra) for i, t in enumerate(texts)], ", ".join(["doc_id long, text string", *[f"{c} string" for c in extra]]))


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    texts, seen, expected = _texts(1), set(), {}
    for number, text in enumerate(texts):
        words = (text or "").split()
        removed = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                removed[at : at + 20] = [True] * 20
            seen.add(window)
        expected[number] = (len(words), sum(removed), " ".join(w for w, r in zip(words, removed, strict=True) if not r))
    got = repeated_passages.remove_repeated_passages(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == expected


def test_shared_bytes_equal_a_scan_of_all_strings(spark):
    texts, seen, expected = _texts(2), set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        removed = [any(strings[at] in seen for at in range(max(0, i - 49), min(i + 1, len(strings)))) for i in range(len(data))]
        seen.update(strings)
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        expected[number] = (len(data), sum(removed), spans, bytes(b for b, r in zip(data, removed, strict=True) if not r))
    got = repeated_bytes.remove_shared_bytes(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected


def test_texts_are_exchanged_once_for_shared_bytes(spark, scratch_dir):
    _frame(spark, _texts(2)).write.parquet(scratch_dir + "/texts")
    found = repeated_bytes.remove_shared_bytes(spark.read.parquet(scratch_dir + "/texts"))
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_equal_all_pairs(spark):
    texts, prints = [*_texts(3), "one more Word", "ONE MORE word"], []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(_frame(spark, texts)).collect()}
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "left long, right long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_benchmark_passages_are_found_and_chance_words_are_not(spark):
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word39", "other")
    docs = _frame(spark, [f"before it {item.upper()}, and after", edited, "word1 word2 word3 word4 word5 word6 else", item[:60], None, ""])
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start_word"], round(r["similarity"], 3)) for r in decontaminate.leaked_passages(docs, benchmark).collect()}
    assert got == {(0, 1): (2, 1.0), (1, 1): (0, round(35 / 37, 3))}


def test_personal_data_spans_and_redaction(spark):
    """The addresses and numbers are made up."""
    texts = ["é a@b.com@c.de x", "1.2.3.4.5 256.1.1.1 +1 (743) 555-3824, 4465758382889437", None, "nothing 12", "1" * 30_000 + "@"]
    got = {r["doc_id"]: r for r in pii.report_personal_data(_frame(spark, texts)).collect()}
    spans = ["email:2:9", "ip:0:7,phone:20:37,card:39:55", "", "", ""]
    assert [got[i]["spans"] for i in range(5)] == spans
    assert [got[i]["base_sha256"] for i in range(5)] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]
    again = spark.createDataFrame([(1, "to a@b.com"), (1, "to a@b.com"), (1, "c@d.org"), (None, "at 1.2.3.4")], "doc_id long, text string")
    assert sorted(r["spans"] for r in pii.report_personal_data(again).collect()) == ["email:0:7", "email:3:10", "email:3:10", "ip:3:10"]
    assert sorted(r["text"] for r in pii.redact(again).collect()) == ["[email]", "at [ip]", "to [email]", "to [email]"]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(_frame(spark, texts)).collect()}
    assert [clean[i] for i in range(4)] == ["é [email]@c.de x", "[ip].5 256.1.1.1 [phone], [card]", None, "nothing 12"]


def test_numbers_in_unusual_forms_are_added(spark):
    """The addresses and card numbers are made up."""
    texts = ["host 10.20.30.40 is up", "card 4465 7583 8288 9437 ok", "host 10[.]20[.]30[.]40 is up", "card 4465.7583.8288.9437 ok",
             "host 10[.]20[.]30[.]400 is up", "card 4465.7583.8288.9438 ok"]
    got = {r["doc_id"]: r["text"] for r in pii.redact(_frame(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == ["host [ip] is up", "card [card] ok"] * 2
    assert got[4] == texts[4]


@pytest.mark.parametrize("times", [2, 100])
def test_unconfirmed_personal_data_that_looks_confirmed_is_added(spark, times):
    """The addresses and numbers are made up."""
    texts = ["write to jane@example.org today", "call +49 (030) 555-7713 now", "write to jane [at] example.org today", "call (030) 555-7713 now",
             "look (at) me", "number 9807915762804490 it is", "id 9c8b45435718dcc7 it is"]
    got = {r["doc_id"]: r["text"] for r in pii.redact(_frame(spark, texts * times)).collect()}
    assert [got[i] for i in range(len(got))] == ["write to [email] today", "call [phone] now", "write to [email] today", "call [phone] now", *texts[4:]] * times


def test_budgets_go_to_siblings_first_and_prefixes_reach_them(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "x", 100)], "domain string, lang string, tokens long")
    got = {(r["domain"], r["lang"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["domain", "lang"], {}, 100, 1).collect()}
    assert got == {("a", "x"): 40.0, ("a", "y"): 10.0, ("b", "x"): 50.0}
    docs = spark.createDataFrame([(i, "w " * 5, "a" if i % 3 else None) for i in range(3000)], "doc_id long, text string, lang string")
    mixed = mixing.mix_sources(docs, ["lang"], {"a": 1.0}, 6000).collect()
    taken = {lang: sum(r["tokens"] * r["copies"] for r in mixed if r["lang"] == lang) for lang in ("a", mixing.NO_VALUE)}
    assert taken == {"a": 3000, mixing.NO_VALUE: 3000}


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(4)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    docs = spark.createDataFrame([(i, make("abcde" if i % 2 else "fghij"), "one" if i % 2 else "two") for i in range(400)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 300"), steps=600)
    odd = spark.createDataFrame([(900, None, None), (901, "123 !", "one"), (902, "", None)], docs.schema)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs.where("doc_id >= 300").union(odd), model).collect()}
    assert all(r["lang_pred"] == r["lang"] for i, r in got.items() if i < 900)
    assert all(got[i]["lang_pred"] == "und" and got[i]["rejected"] for i in (900, 901, 902))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nx" * 1000)]
    packages = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "web"))
    got = {r["record_id"]: r for r in web_archive.read_packages(packages).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert bytes(got[1]["payload"]).decode() == pages[0][2] and bytes(got[5]["payload"]).decode() == pages[4][2]
    assert got[2]["payload_digest"] == web_archive.payload_digest(pages[0][2].encode())


def test_pages_without_or_with_repeated_keys_are_archived(spark, tmp_path):
    pages = [(None, "u", "a"), (None, "u", "b"), (None, "u", "b"), (7, "u", "a"), (7, "u", "ccc"), (9, "u", "ccc")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = web_archive.page_archive_round_trip(spark, str(tmp_path)).drop("payload_digest").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, "revisit", 7), (None, 1, "response", None), (None, 1, "response", None),
                                                                 (7, 1, "response", None), (7, 3, "response", None), (9, 3, "revisit", 7)]))


def test_damaged_records_are_an_error():
    record = web_archive._record(1, "u", b"some payload", None)
    assert web_archive._parse(record)[-1] == b"some payload"
    with pytest.raises(ValueError, match="digest"):
        web_archive._parse(record.replace(b"some payload", b"same payload"))


def test_url_parts_rules_and_segments(spark):
    urls = ["HTTP://Sub.Example.NET/en/1?q#f", "x://a.net/de", "http://b.org?x", None, "no scheme", "http://spamfarm.example.com/en/"]
    pages = spark.createDataFrame([(i, u, "the spam farm in the") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = [tuple(r)[1:5] for r in sorted(url_filter.judge_urls(pages).collect())]
    assert got[:5] == [("sub.example.net", "/en/1", "example.net/en/", "allow"), ("a.net", "/de", "net/", "block"),
                       ("b.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert url_filter.segment("spamfarm", {"spam": 5, "farm": 5, "the": 9}, 19) == ["spam", "farm"]


def test_registered_names_are_judged(spark):
    """The hosts are made up."""
    unwanted = ["http://cheapcasino.com/", "https://www.cheapcasino.co.uk/", "http://cheapcasino.de:80/", "http://m.cheapcasino.com./"]
    others = ["http://www.goodnews.com/", "https://goodnews.co.uk/", "http://goodnews.de/", "http://m.goodnews.info/"]
    pages = spark.createDataFrame([(i, u, "cheap casino and good news") for i, u in enumerate(unwanted + others)], "page_id long, url string, html string")
    assert [r["verdict"] for r in sorted(url_filter.judge_urls(pages, rules=[("allow", "rule.example", "/")]).collect())] == ["block"] * 4 + ["allow"] * 4


def test_hosts_without_a_marking_word_are_blocked_for_the_company_their_words_keep(spark):
    """The hosts are made up; rows share a key or have none."""
    urls = [f"http://{a}{b}.com/" for a in ("luckycasino", "luckybet", "jackpotcasino", "jackpotbet") for b in ("win", "spin", "prize")]
    urls += [f"http://{a}{b}.com/" for a in ("garden", "river", "music") for b in ("news", "school", "club", "house")]
    asked = ["http://luckyjackpot.com/", "http://jackpotspin.com/", "http://rivermusic.com/"]
    text = "lucky jackpot casino bet win spin prize garden river music news school club house"
    pages = spark.createDataFrame([(None if i % 2 else 1, u, text) for i, u in enumerate(urls + asked)], "page_id long, url string, html string")
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, rules=[("allow", "rule.example", "/")]).collect()}
    assert len(got) == len(urls) + 3
    assert [got[u[7:-1]] for u in asked] == ["block", "block", "allow"]


def test_rare_words_of_a_large_vocabulary_stay_whole(spark):
    """Invented words fill the vocabulary; each occurs more often than `quillwort`."""
    letters = "bcdfghjklm"
    common = " ".join("".join(letters[int(d)] for d in f"{n:05}") for n in range(60_000))
    pages = spark.createDataFrame([(common,), (common,), ("quill wort quill wort quill wort quillwort farm farm farm farm",)], "html string")
    hosts = spark.createDataFrame([("www.quillwortfarm.com",), ("quillwort.co.uk",), ("",)], "host string")
    counts = url_filter.word_counts(pages)
    assert counts.where("word = 'farm'").first()["count"] == 4 and counts.count() == 60_004
    got = {r["host"]: r["named"] for r in url_filter.host_words(hosts, counts).collect()}
    assert got["www.quillwortfarm.com"][-2:] == ["quillwort", "farm"] and got["quillwort.co.uk"] == ["quillwort"] and got[""] == []


def test_neighbours_reach_most_of_brute_force(spark):
    random_vectors = np.random.default_rng(6).normal(size=(1500, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [math.nan] * 16), (2060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0").select("vec_id"), most=10).collect()
    scores = random_vectors @ random_vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(n)) for q in range(0, 1500, 100) for n in np.argsort(-scores[q])[:10]}
    assert len(got) == 150 and len(best & {(r["query_id"], r["vec_id"]) for r in got}) >= 135
    assert all(r["score"] == pytest.approx(scores[r["query_id"], r["vec_id"]]) for r in got)


def test_one_very_large_vector_leaves_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(1500, 16))
    vectors[700] *= 1e6
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0").select("vec_id"), most=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(n)) for q in range(0, 1500, 100) for n in np.argsort(-scores[q])[:10]}
    assert len(got) == 150 and len(best & {(r["query_id"], r["vec_id"]) for r in got}) >= 135


def test_equal_vectors_are_each_others_neighbours_by_key(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(60, [0.5, 0.5]), (61, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id IN (2, 50, 60)").select("vec_id"), most=5).collect()
    found = {q: [r["vec_id"] for r in sorted(got) if r["query_id"] == q] for q in (2, 50, 60)}
    assert found == {2: [0, 1, 3, 4, 5], 50: [0, 1, 2, 3, 4], 60: [0, 1, 2, 3, 4]}
    alone = table.where("vec_id = 60")
    assert neighbours.nearest(alone, alone.select("vec_id")).count() == 0


@pytest.mark.parametrize("run", [
    repeated_passages.remove_repeated_passages, repeated_bytes.remove_shared_bytes, simhash.near_duplicates, pii.report_personal_data,
    pii.redact, mixing.balanced_mix, lambda d: language_id.identify_languages(d, language_id.train_language_model(d))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_documents_without_a_key_stay_whole(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, passage), (None, passage), (1, passage), (2, passage)], "doc_id long, text string")
    for run, units in ((repeated_passages.remove_repeated_passages, 40), (repeated_bytes.remove_shared_bytes, len(passage))):
        got = [(r["doc_id"], r["n_removed"]) for r in run(docs).collect()]
        assert sorted(got, key=str) == [(1, 0), (2, units), (None, 0), (None, 0)]


def test_sliding_minima_of_every_length():
    draw = np.random.default_rng(4)
    for length in range(100):
        values = draw.integers(0, 50, length).astype(np.uint64)
        for width in (7, 13, 31):
            expected = [values[at : at + width].min() for at in range(length - width + 1)]
            assert hashing.sliding_minimum(values, width).tolist() == expected


@pytest.mark.parametrize("size", [1, 14, 25, 32, 45, 60])
def test_tables_of_few_short_texts(spark, size):
    """Batches that hold hardly more than one window, or less."""
    passage = " ".join(f"w{i}" for i in range(size))
    for texts in ([passage], [passage[:size], passage[:size]], ["a", passage[:size], None]):
        docs = _frame(spark, texts)
        removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
        assert removed == dict.fromkeys(range(len(texts)), 0)
        repeats = {i for i, t in enumerate(texts) if t and len(t) >= 50 and t in texts[:i]}
        shared = {r["doc_id"]: r["n_removed"] for r in repeated_bytes.remove_shared_bytes(docs).collect()}
        assert shared == {i: len(t) if i in repeats else 0 for i, t in enumerate(texts)}


def test_pipeline_keeps_one_of_repeated_rows(spark, scratch_dir):
    """Invented documents: clean ones, each stored twice, some without an id or with another's, and a benchmark passage."""
    import corpus_pipeline

    draw = random.Random(9)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(200)] for lang, letters in (("en", "abcdefgh"), ("de", "ijklmnop"))}
    texts = [(lang, " ".join(draw.choices(words[lang], k=80))) for lang in words for _ in range(20)]
    passage = " ".join(f"item{i}" for i in range(30))
    rows = [(None if i % 10 == 0 else i // 2, text, lang, "web", len(text)) for i, (lang, text) in enumerate(texts)] * 2
    rows += [(900, f"{texts[0][1]} {passage}", "en", "web", 1), (None, f"{passage} {texts[1][1]}", "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    # Two texts under one id: only the second one leaked.
    spark.createDataFrame([(1, "some other words that no document holds"), (1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, scratch_dir)
        kept.append(sorted(r["text"] for r in docs.collect()))
    assert kept[0] == sorted([t for _, t in texts] + [rows[-1][1], rows[-2][1]])
    assert kept[1] == kept[2] == sorted(t for _, t in texts)
    # The mix takes each row once, with its number of copies.
    assert len(set(kept[3])) == len(kept[3]) and set(kept[3]) <= set(kept[2])
