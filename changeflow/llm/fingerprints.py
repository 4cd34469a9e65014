"""Document fingerprints: a Merkle tree over sections, paragraphs and clauses.

A section is text between blank lines, a paragraph one line of it, and a
clause a paragraph's text up to a punctuation mark and the white space after it.
A long clause is cut further where its bytes show certain digits, so an edit
leaves the other pieces as they are. Each node's digest is the hash of its
children's digests, so two documents are equal when their roots are, and where
they differ only the differing branches need to be followed.
Everything is a column expression: no shuffle, no Python.

A null text counts as empty, and an empty text has a tree with one empty
paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_END = r"(?<=[.,;:!?|]\s)"
LONG_CLAUSE = 160  # characters
PIECE_END = r"(?<=[15].[26AE])"  # by the lower digits of two neighbouring bytes; about every thirty bytes


def _leaves(clause: Column) -> Column:
    pieces = F.split(F.hex(F.encode(clause, "UTF-8")), PIECE_END)
    return F.when(F.char_length(clause) <= LONG_CLAUSE, F.array(F.xxhash64(clause))).otherwise(
        F.transform(pieces, lambda piece: F.xxhash64(piece)))


def tree(text: Column) -> Column:
    """The clause digests of a text: an array of sections, each an array of paragraphs, each an array of longs."""
    sections = F.split(F.coalesce(text, F.lit("")), r"\n(?=\n)")
    return F.transform(sections, lambda section: F.transform(
        F.split(section, r"\n"),
        lambda paragraph: F.flatten(F.transform(F.split(paragraph, CLAUSE_END), _leaves)),
    ))


def section_digests(nodes: Column) -> Column:
    """One digest per section: the hash of the hashes of its paragraphs."""
    return F.transform(nodes, lambda section: F.xxhash64(F.transform(section, lambda paragraph: F.xxhash64(paragraph))))


def root(nodes: Column) -> Column:
    """The root of the tree as 64 hexadecimal digits; equal texts have equal roots."""
    return F.sha2(F.array_join(F.transform(section_digests(nodes), lambda d: d.cast("string")), ","), 256)


def clauses(nodes: Column) -> Column:
    """The different digests of a tree's clauses, empty ones left out."""
    return F.array_remove(F.array_distinct(F.flatten(F.flatten(nodes))), F.xxhash64(F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """Share of clauses that two trees have in common, from 0 to 1 (1 for equal texts).

    Twice the number of shared different clauses over the sum of both trees'
    different clauses; 0 if neither has any and the texts differ.
    """
    a, b = clauses(one), clauses(other)
    share = F.try_divide(F.lit(2.0) * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b))
    return F.when(one.eqNullSafe(other), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``other`` that are new or changed since ``one``.

    Only sections that the other tree lacks are followed, and in them only the
    paragraphs that its own differing sections lack. Paragraphs that merely
    moved down because others were inserted are not reported.
    """
    old, new = section_digests(one), section_digests(other)
    differing = F.filter(F.arrays_zip(old.alias("digest"), one.alias("paragraphs")), lambda s: ~F.array_contains(new, s["digest"]))
    known = F.transform(F.flatten(F.transform(differing, lambda s: s["paragraphs"])), lambda paragraph: F.xxhash64(paragraph))
    found = F.flatten(F.zip_with(new, other, lambda digest, section: F.when(
        F.array_contains(old, digest), F.transform(section, lambda _: F.lit(None).cast("long"))).otherwise(
        F.transform(section, lambda paragraph: F.xxhash64(paragraph)))))
    fresh = F.array_except(found, known)
    numbered = F.transform(found, lambda digest, i: F.when(digest.isNotNull() & F.array_contains(fresh, digest), i))
    return F.filter(numbered, lambda i: i.isNotNull())
