"""The Merkle manifest against a plain version that builds each tree in a list."""

from __future__ import annotations

import hashlib
import zlib

from platewise.llm import merkle
from tests.conftest import spark

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes: list[str], i: int, claimed: str) -> tuple[list[str], str, str]:
    """Siblings from leaf ``i`` up, where ``claimed`` leads, and the top."""
    siblings = []
    while len(hashes) > 1:
        first = i // 16 * 16
        before, after = hashes[first:i], hashes[i + 1:first + 16]
        siblings += before + after
        claimed = digest(*before, claimed, *after)
        hashes = [digest(*hashes[k:k + 16]) for k in range(0, len(hashes), 16)]
        i //= 16
    return siblings, claimed, hashes[0]


def expected(rows) -> dict:
    trees: dict = {}
    for doc_id, text, lang, source, n_chars in rows:
        copy = text
        if text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
            copy = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        leaf, claimed = (row_digest((doc_id, source, lang, n_chars, t)) for t in (text, copy))
        trees.setdefault(source, []).append((doc_id, leaf, claimed))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for leaves in trees.values():
        leaves.sort()
    tops = [climb([leaf for _, leaf, _ in trees[s]], 0, "")[2] for s in sources]
    result = {}
    for k, source in enumerate(sources):
        hashes = [leaf for _, leaf, _ in trees[source]]
        for i, (doc_id, leaf, claimed) in enumerate(trees[source]):
            inner, top, _ = climb(hashes, i, claimed)
            outer, folded, root = climb(tops, k, top)
            result[doc_id] = (leaf, tops[k], root, digest(*inner, *outer), folded, folded == root)
    return result


def proofs(spark, tmp_path, rows) -> list:
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    return merkle.document_proofs(spark, str(tmp_path)).collect()


def test_same_as_plain_trees(spark, tmp_path):
    # One source of 300 rows (three levels), sources of one row, a null and an empty source, and null values.
    rows = [(i, f"Text {i} É\nZ", "en" if i % 3 else None, "big", i) for i in range(300)]
    rows += [(1000 + i, None if i == 3 else "Same Text", None, s, None)
             for i, s in enumerate([None, None, "", "é", "z", "Z", "a/b", "'q"] + [f"s{k}" for k in range(20)])]
    got = proofs(spark, tmp_path, rows)
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(rows)
    assert any(not r["verified"] for r in got)


def test_single_row_and_no_rows(spark, tmp_path):
    row = (7, "only", "en", None, 4)
    [got] = proofs(spark, tmp_path / "one", [row])
    assert tuple(got)[1:] == expected([row])[7]
    assert proofs(spark, tmp_path / "none", []) == []


def test_repeated_rows_and_null_keys_are_leaves_of_their_own(spark, tmp_path):
    rows = [(None, "x", "en", "s", 1)] * 20 + [(5, "y", "en", "s", 1)] * 20
    got = proofs(spark, tmp_path, rows)
    assert len(got) == 40 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
