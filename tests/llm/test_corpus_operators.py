"""Corpus operators against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from bazaar.llm import balanced_shards, decontaminate, line_runs, packed_ids, repetition, sentence_pieces, shared_strings, simhash, surrogates

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau"
LINES = "first common line here\nsecond common line here\nthird common line here\n\nfourth common line here"
LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(6000))
#: Two words that differ, though hashes which only add up letters by place take them for equal.
TURNS = "".join("ab"[i.bit_count() % 2] for i in range(512))
MIRRORED = TURNS.translate(str.maketrans("ab", "ba"))
TEXTS = [
    (1, PASSAGE + " one more ending"),
    (2, "Before it. " + PASSAGE.upper() + " after"),
    (3, None),
    (4, ""),
    (5, LINES + "\nonly in five"),
    (6, "only in six\n" + LINES + "\nend of six"),
    (6, "only in six\n" + LINES + "\nend of six"),
    (7, LONG),
    (8, LONG + " changed"),
    (9, "spam spam spam " * 40),
    (10, "  \n\t "),
    (12, "a\n\n\nb \n c\t\td\u3000\ne  f's it's x\u00d7, \u00e9. <|endoftext|>\n"),
    (11, "été Ünïcode 日本語 " * 12),
    (13, f"{TURNS} x y {MIRRORED} x z {TURNS[:300]} {MIRRORED[:300]}"),
    (None, LINES),
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "own", 5) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, line int").repartition(3).persist()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_leaks_are_all_windows_of_ten_words(spark, docs, none):
    items = [("a", PASSAGE), ("b", "end of six"), ("c", None), (None, "..."), ("d", " ".join(PASSAGE.split()[:9]) + " other")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: word.findall((text or "").translate(lower))
    for block_bytes in (decontaminate.BLOCK_BYTES, 100):
        found = by_id(decontaminate.leak_report(decontaminate.mark_leaks(spark, docs, benchmark, block_bytes=block_bytes)))
        for doc_id, text in TEXTS:
            words, hit, ids = split(text), set(), set()
            for item, passage in items:
                own = split(passage)
                size = min(10, len(own))
                windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit.update(range(i, i + size))
                        ids.add(item)
            row = found[doc_id]
            digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(ids), digest)
    clean = decontaminate.without_leaks(spark, docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id in (1, 2, 6)").count() == 0 and clean.count() == len(TEXTS) - 4
    assert decontaminate.mark_leaks(spark, none, benchmark).count() == 0
    assert decontaminate.mark_leaks(spark, docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def longest_repeat(words):
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            size = 0
            while i + size < len(words) and words[i + size] == words[j + size]:
                size += 1
            best[i], best[j] = max(best[i], size), max(best[j], size)
    return best


def test_quality_measures(docs, none):
    found = by_id(repetition.judge(docs))
    for doc_id, text in TEXTS:
        text, row = text or "", found[doc_id]
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(repeated) and row.n_dup_lines == len(lines) - len(set(lines))
        if len(words) < 500:
            best = longest_repeat(words)
            assert row.longest_repeat == max(best, default=0)
            assert row.n_covered_words == len({i + k for i, size in enumerate(best) if size >= 10 for k in range(size)})
    assert not found[9].kept and found[7].kept and found[3].base_failed
    assert repetition.good_documents(docs).columns == docs.columns and repetition.judge(none).count() == 0


def test_later_copies_of_line_runs_go(spark, docs, none):
    found = by_id(line_runs.remove_repeated_runs(spark, docs))
    assert found[5].text == TEXTS[4][1]
    assert found[6].text == "only in six\nend of six" and found[6].n_removed_lines == 4
    assert found[None].text == "" and found[3].text is None and found[10].text == TEXTS[10][1]
    assert all(found[i].n_removed_lines == 0 for i in (1, 2, 3, 4, 7, 8, 9, 11))
    assert line_runs.remove_repeated_runs(spark, none).count() == 0


def test_copies_that_overlap_the_first_one_stay(spark):
    texts = ["a\nb\na\nb\na", "\n".join("x" * 5), "\n".join("y" * 7), "a\nb\na"]
    found = by_id(line_runs.remove_repeated_runs(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].text for i in range(4)] == [texts[0], texts[1], "y\ny\ny", ""]


def test_later_copies_of_long_paragraphs_go(spark):
    words = [f"word{i}" for i in range(50)]
    one, two, short = " ".join(words), " ".join(words[:20]) + "\n" + " ".join(words[20:][::-1]), " ".join(words[1:])
    texts = ["a\n" + one, one + "\nb", two + "\nc", "d\n" + two + "\ne", short, short + "\nf", "字" * 50, "g\n" + "字" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_runs.remove_repeated_runs(spark, docs))
    assert [found[i].text for i in range(8)] == [texts[0], "b", texts[2], "d\ne", short, texts[5], texts[6], "g"]
    assert [found[i].n_removed_lines for i in range(8)] == [0, 1, 0, 2, 0, 0, 0, 1]


def test_shared_strings_match_brute_force(spark, docs, none):
    order = lambda i: (i is None, i or 0)
    first: dict[bytes, tuple] = {}
    for doc_id, text in TEXTS:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(order(doc_id), first.get(data[i : i + 50], order(doc_id)))
    rows = shared_strings.remove_shared_strings(spark, docs).collect()
    assert len(rows) == len(TEXTS)
    texts = dict(TEXTS)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        gone = {i + k for i in range(len(data) - 49) if first[data[i : i + 50]] < order(row.doc_id) for k in range(50)}
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), spans)
        assert bytes(row.kept) == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert shared_strings.remove_shared_strings(spark, none).count() == 0


def test_copies_are_folded_before_texts_are_shuffled(spark):
    rows = spark.range(900, numPartitions=3).selectExpr("900 - id as id", "if(id % 3 = 0, 'common', concat('own ', id)) as text")
    texts = rows.selectExpr("id", "xxhash64(text) as digest", "unhex(sha2(text, 256)) as key", "text")
    folded = texts.mapInArrow(shared_strings.fold_copies, "id long, digest long, key binary, text string")
    assert folded.where("text = 'common'").count() == 3 and folded.where("text is null").count() == 3
    found = {r.text: r.id for r in shared_strings.distinct_texts(texts, 8).collect()}
    assert len(found) == 601 and found["common"] == 3 and found["own 1"] == 899


def test_packed_ids_are_those_of_the_tokenizer(spark, docs, none):
    rows = packed_ids.stored_ids(spark, docs).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(packed_ids.default_vocabulary())
    texts, start = dict(TEXTS), 0
    assert [r.doc_id for r in rows] == [None, *sorted(i for i, _ in TEXTS if i is not None)]
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, packed_ids.END_ID]
        assert (row.start, row.n_ids) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert packed_ids.stored_ids(spark, none).count() == 0


def test_pieces_are_those_of_the_library_and_decode_exactly(docs, none):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=sentence_pieces.default_model())
    for row in sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs)).collect():
        assert row.decoded == row.text and row.n_ids == len(row.ids or ())
        assert row.text is None or row.ids == library.encode(row.text)
    assert sentence_pieces.encode_texts(none).count() == 0


def test_all_texts_of_a_slice_are_decoded_at_once():
    pieces = sentence_pieces.load_pieces(sentence_pieces.default_model())
    texts = ["left out", "naïve  \U0001f600", None, "", "a\u2581b"]
    ids = sentence_pieces._encode(sentence_pieces.default_model(), pa.record_batch({"text": pa.array(texts)}))["ids"]
    assert pieces.decode(ids.slice(1)).to_pylist() == texts[1:]
    with pytest.raises(ValueError):
        pieces.decode(pa.array([[5, None]], pa.list_(pa.int32())))


def test_near_copies_match_all_pairs(spark, docs, none):
    def fingerprint(text):
        words = WORD.findall(text or "")
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(re.sub("[A-Z]", lambda m: m[0].lower(), g), 42) for g in grams]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    known = [(i, text) for i, text in TEXTS if i is not None]
    prints = {i: fingerprint(text) for i, text in known}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    for row in simhash.near_copies(spark, docs.where("doc_id is not null")).collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", group[row.doc_id])
    kept = simhash.first_of_each(spark, docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert simhash.near_copies(spark, none).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, LINES), (2, PASSAGE), (1, LINES)], "doc_id long, text string")
    assert sorted(r.text for r in simhash.first_of_each(spark, docs).collect()) == sorted([PASSAGE, LINES])


def test_chains_of_fingerprints_are_one_component(spark):
    chain = [(i, (1 << i) - 1) for i in range(60)] + [(100, -1)]
    links = simhash.link_fingerprints(spark.createDataFrame(chain, "doc_id long, fingerprint long"), 1, subtree_rows=8)
    roots = {r.node: r.root for r in simhash.connected_components(spark, links).collect()}
    assert len(roots) == 60 and len(set(roots.values())) == 1


def test_linking_many_fingerprints_takes_little_memory():
    values = np.unique(np.random.default_rng(7).integers(0, 1 << 60, 12_000, dtype=np.uint64))
    near = values[:50] ^ np.uint64(0b1011)
    tracemalloc.start()
    found = {(values[a], near[b]) for x, y in simhash.linked(values, near, 3) for a, b in zip(x, y, strict=True)}
    assert sum(len(a) for a, _ in simhash.linked(values, values, 3)) == len(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == set(zip(values[:50], near, strict=True))
    assert peak < 50e6


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, none):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(pmod(hash(id), 900) as int)) as text")
    rows = balanced_shards.assign_shards(spark, many, 7).collect()
    loads, places, slots = Counter(), {}, {}
    for row in rows:
        loads[row.shard] += row["size"]
        assert places.setdefault(row.text_crc32, row.shard) == row.shard
        slots.setdefault(row.shard, []).append(row.slot)
    assert max(loads.values()) - min(loads.values()) < 10
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert balanced_shards.shard_table(spark, docs).count() == len(TEXTS) and balanced_shards.shard_table(spark, none).count() == 0


def test_surrogates_keep_kind_form_and_identity(spark):
    # all people, numbers and secrets here are made up for the test
    texts = [
        (1, "Write to jane.roe@shop.example or +1 (212) 555-0187, card 4111 1111 1111 1111."),
        (2, "JANE.ROE@shop.example paid with 4111111111111111 from 203.0.113.9; order 1234567890123456."),
        (3, 'Mrs. Helen Doe met Mr Doe. г-жа Анна Петрова. token = "0123456789abcdef0123456789abcdef01234567"'),
        (4, "Version 2.0.1 has nothing to hide."),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(surrogates.replace_personal_data(spark, docs, "key"))
    assert re.fullmatch(r"Write to (\S+@example\.\w+) or \+1 \(\d{3}\) \d{3}-\d{4}, card 4\d{3} \d{4} \d{4} \d{4}\.", found[1].text)
    assert "555-0187" not in found[1].text and "jane" not in found[1].text.lower()
    mail, card = re.search(r"\S+@\S+", found[1].text)[0], re.search(r"card ([\d ]+)", found[1].text)[1].replace(" ", "")
    assert mail in found[2].text and card in found[2].text and "1234567890123456" in found[2].text and "203.0" not in found[2].text
    digits = [int(c) for c in card[::-1]]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    names = re.fullmatch(r'Mrs\. (\w+) (\w+) met Mr (\w+)\. г-жа ([А-яё]+) ([А-яё]+)\. token = "[0-9a-f]{40}"', found[3].text)
    assert names and names[2] == names[3] != "Doe" and names[1] in surrogates.GIVEN["latin", "f"].split()
    assert [found[i].text for i in (4, 5, 6)] == [texts[3][1], None, ""] and found[4].n_replaced == 0
    many = spark.range(400).selectExpr("id as doc_id", "concat('call ', lpad(id, 3, '0'), '-10-2000') as text")
    assert surrogates.replace_personal_data(spark, many, "key").select("text").distinct().count() == 400
    assert surrogates.replace_personal_data(spark, docs.where("false"), "key").count() == 0


def test_surrogates_cover_names_without_title_and_other_forms(spark):
    # all people, numbers and secrets here are made up for the test
    texts = [
        (1, "Mrs. Helen Doe called. Helen Doe paid; Doe left. Doeling stays."),
        (2, "Call 212 555 0187 or 212-555-0187."),
        (3, '{"api_key": "abcd1234efgh5678", "n": 1}'),
        (4, "Doe without a title"),
    ]
    found = by_id(surrogates.replace_personal_data(spark, spark.createDataFrame(texts, "doc_id long, text string"), "key"))
    names = re.fullmatch(r"Mrs\. (\w+ (\w+)) called\. (\w+ \w+) paid; (\w+) left\. Doeling stays\.", found[1].text)
    assert names and names[1] == names[3] != "Helen Doe" and names[2] == names[4] != "Doe" and found[1].n_replaced == 3
    phones = re.fullmatch(r"Call (\d{3} \d{3} \d{4}) or (\d{3}-\d{3}-\d{4})\.", found[2].text)
    assert phones and phones[1] == phones[2].replace("-", " ") != "212 555 0187"
    assert re.fullmatch(r'\{"api_key": "[a-z]{4}\d{4}[a-z]{4}\d{4}", "n": 1\}', found[3].text) and "abcd1234" not in found[3].text
    assert found[4].text == texts[3][1]
