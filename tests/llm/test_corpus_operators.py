"""Corpus operators on small invented texts, against brute force or exact round trips."""

import hashlib
import random
from collections import Counter

import pytest

from meterline.llm.graph import connected_components
from meterline.llm import benchmarks, languages, mixing, near_duplicates, repeats, sharding, similar_vectors, text_scores, token_counts, web_records

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "ko", "ri", "tu", "me", "na")) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, repetition inside a text, and odd rows."""
    base, passage = prose(1, 300), prose(2, 60)
    near = base.split()
    near[150] = "changed"
    own = [prose(10 + i, 80) for i in range(12)]
    return [base, base, base.upper(), " ".join(near), prose(3, 50) + " " + passage, passage + "\n" + prose(4, 70), "la " * 90, *own, "", None, " \n ", "one", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("xx", "yy", None)[i % 3], (None, "a", "b")[i % 3], -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text, lower=False):
    return ((text or "").lower() if lower else (text or "")).split()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t, True)) else set() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_texts_apart_from_their_bucket_meet_all_of_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 3)
    # Each set is similar to the next one only; the last one is similar to none.
    sets = [(bytes([i]), list(range(3 * i, 3 * i + 40))) for i in range(12)] + [(b"x", [999])]
    buckets = spark.createDataFrame([(k, 7, len(v)) for k, v in sets], "key binary, bucket long, n_shingles long")
    roots = spark.createDataFrame([(bytes([i]), bytes([0])) for i in range(5)], "node binary, root binary")
    sets = spark.createDataFrame(sets, "key binary, shingles array<long>")
    links = near_duplicates._links_in_blocks(buckets, roots, sets, 85)
    assert all(abs(r.a[0] - r.b[0]) == 1 for r in links.collect())
    found = connected_components(links, roots).collect()
    assert {bytes(r.node): bytes(r.root) for r in found} == {bytes([i]): bytes([0]) for i in range(12)}


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeats_match_a_count_of_all_windows(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen = Counter(tuple(words(t)[i : i + 35]) for t in texts for i in range(len(words(t)) - 34))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].sha256) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_passages_are_found_with_their_place(spark, block):
    item = "Größe one, two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "Vor. GRößE One two (three) four five six seven eight nine! Nach"), (2, None), (3, "short item"), (4, "no hit")], "doc_id long, text string")
    bench = spark.createDataFrame([("b", item), ("a", "Short, item"), (None, None), ("c", "")], "item_id string, text string")
    found = {r.doc_id: (r.text, r.passages) for r in benchmarks.find_passages(docs, bench, automaton_bytes=block).collect()}
    text, hit = found[1]
    assert (hit.n_words, hit.n_hit, hit["items"]) == (12, 10, ["b"])
    assert [text[s.start : s.end] for s in hit.spans] == ["GRößE One two (three) four five six seven eight nine"]
    assert found[3][1]["items"] == ["a"] and found[2][1].n_words == 0 and found[4][1].n_hit == 0


def test_mix_meets_targets_and_agrees_with_itself(spark):
    rows = [(i, prose(i, 20 + i % 90), None, "abcd"[i % 4], 0) for i in range(1200)] + [(5000, None, None, None, 0)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    by = {}
    for r in mixed:
        by.setdefault(r.source, []).append(r)
        assert 0 <= r["copies"] <= 2
    for source, part in by.items():
        assert abs(sum(r["size"] * r["copies"] for r in part) - part[0].target) <= 110, source
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r.doc_id: r["copies"] for r in mixed} == {r.doc_id: r["copies"] for r in again}


def test_shards_are_even_and_hold_copies_together(spark):
    rows = [(i, f"text {i % 40 if i < 200 else i}" if i % 50 else None) for i in range(1003)]
    placed = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r["slot"])
    assert sorted(slots) == list(range(7)) and sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in placed}
    assert all(len({shard[i] for i in range(g, 200, 40) if i % 50}) == 1 for g in range(1, 10))


def test_languages_are_told_apart(spark):
    rows = [(f"der die und {prose(i, 20)} schön", "de") if i % 2 else (f"the and of {prose(i, 20)} which", "en") for i in range(40)]
    detect = languages.nearest_language(languages.language_profiles(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string")))
    assert detect("die schön und der")[0] == "de" and detect("which of the")[0] == "en"
    assert detect(None) == detect("123 !") == ("und", 0.0)


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("▁", -4.0), ("▁b", -3.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("ba", -5.0), ("ko", -4.0), ("▁ko", -3.5), ("k", -6.0), ("o", -6.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    counter = token_counts.TokenCounter(tuple(vocabulary))
    for text in ("ab", "baba kok", "b  a", "abab koba o", "kokobaab"):
        assert counter.count(text) == len(tokenizer.encode(text).tokens), text
    assert counter.count(None) == counter.count("") == 0


def test_held_out_texts_score_better_than_word_frequencies(spark):
    lines = {0: "the cat sat on the mat and the dog ran", 1: "der hund lief und die katze sass auf der matte"}
    rows = [(i, " ".join(random.Random(i).choices(lines[i % 2].split(), k=60))) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [r for r in text_scores.score_texts(docs, docs.doc_id % 5 != 0).collect()]
    held = [r for r in scores if r.doc_id % 5 == 0 and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert len(scores) == 201 and all(r.score < 0 for r in scores)


def test_similar_vectors_match_all_pairs(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    vectors = [[x + rng.gauss(0, 0.05) for x in centres[i % 30]] for i in range(150)] + [centres[0], centres[0], None, [0.0] * 16, [float("nan")] * 16]
    found = {r.vec_id: r.n_links for r in similar_vectors.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5

    for i, v in enumerate(vectors):
        true = 0 if i >= 152 else sum(cosine(v, w) >= 0.95 for j, w in enumerate(vectors[:152]) if j != i)
        assert found[i] == true


def test_records_refer_to_their_source(spark):
    page = "<html><script>no</script><p>A &amp; B</p><p>C</p></html>".encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Note: kept\r\n\r\n"
    rows = [("<r1>", "http://a.example/", "2026-01-01T00:00:00Z", head + page), ("<r2>", None, None, None)]
    made = web_records.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    assert [(r.refers_to, r.type) for r in made] == [("<r1>", "metadata"), ("<r1>", "conversion"), ("<r2>", "metadata")]
    assert bytes(made[1].block).decode() == "A & B\nC" and "WARC-Refers-To: <r1>" in made[1].header
    assert web_records.digest(page).encode() in bytes(made[0].block) and b"http-x-note: kept" in bytes(made[0].block)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (near_duplicates.near_duplicates(docs), repeats.remove_repeats(docs), mixing.mix_sources(docs), sharding.shard_rows(docs),
                   text_scores.score_texts(docs, docs.doc_id > 0), similar_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.collect() == []
    assert languages.language_profiles(docs) == {}
