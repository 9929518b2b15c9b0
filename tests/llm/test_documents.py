"""Document operators against brute force on small tables with odd rows."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from featureflow.llm import exact_dedup, line_dedup, mixing, repeated_passages, simhash
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, words
from tests.support import assert_same, duck

WORD = r"[^\x20\x09-\x0D]+"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_groups_and_survivors(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    got = by_id(exact_dedup.duplicate_groups(docs))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        sha = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), sha)
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    wanted = [r for r in docs.collect() if got[r["doc_id"]]["kept"]]
    assert sorted(kept.collect(), key=lambda r: r["doc_id"]) == wanted


def _fingerprint(text, size):
    found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + size]) for i in range(len(found) - size + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(fps, distance):
    root = {i: i for i in fps}
    for _ in fps:
        for a, b in combinations(fps, 2):
            if (fps[a] ^ fps[b]).bit_count() <= distance:
                root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("paired_bucket", [0, 32])
def test_near_duplicates_by_either_way_of_linking(spark, paired_bucket):
    base = words(5, 300).split()
    edited = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 300, 12)]
    texts = [*odd_texts(), " ".join(base), *edited, *edited[:3]]
    got = by_id(simhash.near_duplicate_groups(documents(spark, texts), paired_bucket=paired_bucket))
    fps = {i: _fingerprint(t, 3) for i, t in enumerate(texts)}
    roots = _components(fps, 2)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{fps[i]:016x}", roots[i]) for i in fps}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_connect_all_within_the_distance(spark, distance):
    rng = np.random.default_rng(distance)
    centres = [int(x) for x in rng.integers(0, 1 << 63, 12)]
    fps = {c ^ sum(1 << int(b) for b in rng.integers(0, 63, k)) for c in centres for k in range(5) for _ in range(4)}
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = [tuple(r) for r in simhash.fingerprint_links(df, distance, paired_bucket=4).collect()]
    assert all((u ^ v).bit_count() <= distance for u, v in links)
    root = {f: f for f in fps}
    for _ in fps:
        for u, v in links:
            root[u] = root[v] = min(root[u], root[v])
    assert root == _components({f: f for f in sorted(fps)}, distance)


def test_mix_fills_its_targets_and_repeats(spark):
    texts = [*odd_texts(), *(words(i, 1 + i * 7 % 90) for i in range(300))]
    docs = documents(spark, texts)
    got = by_id(mixing.mix(docs))
    assert {i: r["size"] for i, r in got.items()} == {i: len(re.findall(WORD, t or "")) for i, t in enumerate(texts)}
    sizes = Counter()
    for i, r in got.items():
        sizes[i % 3] += r["size"]
        assert r["taken"] <= 2 * r["size"]
    for group in range(3):
        rows = [r for i, r in got.items() if i % 3 == group]
        assert {r["source_size"] for r in rows} == {sizes[group]}
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) < 1
    assert by_id(mixing.mix(docs.repartition(3))) == got
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert copies == Counter({i: r["copies"] for i, r in got.items() if r["copies"]})


def test_excess_above_the_cap_is_shared_by_weight():
    # Of 150 words by weight 3:1:2 the first source would get 75, but has only 20 to give twice.
    assert mixing.source_targets([20, 40, 40], [3, 1, 2], 150, 2) == pytest.approx([40, 110 / 3, 220 / 3])
    assert mixing.source_targets([], [], 0, 2) == []


def test_choice_of_lengths_comes_within_the_shortest_lengths_of_the_budget():
    lengths, counts = [3, 5, 11], [4, 2, 3]
    for budget in range(56):
        taken = mixing.choose_counts(lengths, counts, budget, knapsack=60)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        total = sum(n * t for n, t in zip(lengths, taken))
        assert total <= budget and budget - total <= 5


def _covered(texts, least):
    strings = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - least + 1):
            if strings[text[i : i + least]] > 1:
                gone[i : i + least] = [True] * least
        yield gone


@pytest.mark.parametrize("hot_group", [0, 1000])
def test_repeated_passages_against_every_string(spark, hot_group):
    passage, half = words(8, 30), words(9, 12)
    texts = [*odd_texts(), "ab" * 150, *(f"{words(i, 9)} {passage[i:]} {words(-i, 9)}{half}" for i in range(25)), passage]
    got = by_id(repeated_passages.remove_repeated_passages(documents(spark, texts), least=60, pick=16, hot_group=hot_group))
    data = [(t or "").encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, _covered(data, 60))):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(text), sum(gone), spans)
        assert bytes(got[i]["kept"]) == kept


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def test_lines_within_one_edit_of_an_earlier_one_go(spark):
    line = words(4, 9)
    edits = [line[:k] + x + line[k + d :] for k in range(0, len(line) + 1, 3) for x, d in (("", 1), ("Z", 0), ("Z", 1))]
    texts = ["first\n\n" + edits[5], None, "", *("\n".join([words(i, 6), e, "first", "  "]) for i, e in enumerate(edits)), line]
    lines = [(d, n, text) for d, t in enumerate(texts) for n, text in enumerate((t or "").split("\n"))]
    got = {(r["doc_id"], r["line_no"]): r for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert len(got) == len(lines)
    for at, (d, n, text) in enumerate(lines):
        equal = next((x for x in lines[:at] if x[2] == text), None)
        near = next((x for x in lines[:at] if len(text) >= 20 and len(x[2]) >= 20 and _one_edit(text, x[2])), None)
        origin = equal or near or (d, n)
        assert got[d, n]["kept"] == (not text.strip() or origin == (d, n)), (d, n, text)
        assert (got[d, n]["first_doc_id"], got[d, n]["first_line_no"]) == origin[:2]
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert cleaned[0] == texts[0] and cleaned[1] is None and cleaned[4].split("\n")[-1] == "  "


def test_very_long_lines_within_one_edit(spark):
    line = "é" + words(8, 200_000)
    other = [line[:500_000] + "Z" + line[500_001:], line[:-3] + line[-2:], "Z" + line, line + "ZZ", line]
    rows = line_dedup.repeated_lines(documents(spark, [line, *other, *other[:2]])).collect()
    assert {r.doc_id: (r.kept, r.first_doc_id, r.edits) for r in rows} == {
        0: (True, 0, 0), 1: (False, 0, 1), 2: (False, 0, 1), 3: (False, 0, 1), 4: (True, 4, 0), 5: (False, 0, 0), 6: (False, 1, 0), 7: (False, 2, 0)
    }


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    for run in (
        exact_dedup.duplicate_groups, exact_dedup.drop_exact_duplicates, simhash.near_duplicate_groups, mixing.mix,
        mixing.mixed_documents, repeated_passages.remove_repeated_passages, line_dedup.repeated_lines,
    ):
        assert run(none).count() == 0


def test_exact_duplicates_match_their_sql(spark):
    d = tables_dir("sf0.01")
    assert_same(exact_dedup.documents_exact_duplicates(spark, d).toPandas(), duck(d, exact_dedup.DOCUMENTS_EXACT_DUPLICATES_SQL))


def test_texts_of_lines_that_nobody_asks_for_are_left_out_early(spark):
    rows = spark.range(20_000).selectExpr("id", "unhex(md5(string(id))) AS digest")
    found = {r.id for r in line_dedup._probably_in(rows, rows.where("id % 100 = 0")).collect()}
    assert found >= set(range(0, 20_000, 100))
    assert len(found) < 250
