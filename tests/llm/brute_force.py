"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from os.path import commonprefix

from tests.llm.support import words_of


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(left) == len(right)) :]


def expected_variant_rows(counts: dict[str, int], min_ratio: float = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def expected_component_rows(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Return each text's ID, shingle count and connected component, using all-pairs Jaccard similarity."""
    shingles, components = {
        key: shingle_set(text, width) for key, text in texts.items()
    }, {key: key for key in texts}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left] | shingles[right])
        ) >= Fraction(threshold):
            min_label, max_label = sorted((components[left], components[right]))
            components = {
                key: min_label if label == max_label else label
                for key, label in components.items()
            }
    return [(key, len(shingles[key]), components[key]) for key in texts]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(fields: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    level, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        groups = [level[i : i + arity] for i in range(0, len(level), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        level, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return level[0], proofs


def expected_manifest_rows(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return (ID, language, leaf, subroot, root, proof) for each (ID, source, language, length, text) row."""
    partitions = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    ):
        partitions[row[2]].append(row)
    languages = sorted(
        partitions,
        key=lambda language: (language is not None, (language or "").encode()),
    )
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in partitions[language]], arity)
        for language in languages
    ]
    root, subroot_proofs = (
        build_merkle_tree([subroot for subroot, _ in subtrees], arity)
        if rows
        else (None, [])
    )
    return [
        (row[0], language, hash_leaf(row), subroot, root, proof + subroot_proof)
        for language, (subroot, proofs), subroot_proof in zip(
            languages, subtrees, subroot_proofs
        )
        for row, proof in zip(partitions[language], proofs)
    ]
