"""What secrets look like, and which trigrams a text must hold for a rule to match."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

MOST_STRINGS = 32  # alternatives followed before their trigrams are taken


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the whole match and group 2 must be.

    A pattern with a group ``secret`` marks only that part. So it can begin where a
    run of letters begins, and a very long run is read once instead of once per letter.
    """

    kind: str
    pattern: str
    least: int = 0
    least_value: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least_value=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
# A key reaches to its END line. Without one before the next BEGIN line, as in a cut
# text, it reaches over headers and base64 lines, of which only the last may be short.
_KEY_TO_END = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_KEY_GAP = r"""(?:\\+[rn]|[\s"'+>,;#*|\\])++"""  # line breaks, also escaped ones, and quotes around lines
_KEY_LINES = (
    rf"(?:{_KEY_GAP}[A-Za-z]+-[A-Za-z]+:\x20\S+)*+(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:{_KEY_GAP}[A-Za-z0-9+/=]++(?=["'\\]|[^\S\n]*(?:\n|\Z)))?"""
)
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_LINES})"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+"
         r"(?P<secret>eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+)"),
    Rule("prefixed", r"(?:ghp_|gho_|github_pat_|xoxb-|xoxp-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}"),
    Rule("url_password", r"(?<![a-z0-9+.])[0-9+.]*+(?P<secret>[a-z][a-z0-9+.]*+://[^\s/:@]+:[^\s/:@]+@)"),
)

# A trigram query is a set of alternatives, each a set of trigrams that must all
# be there. An alternative without trigrams means that any text may match.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _both(one: Query, other: Query) -> Query:
    return frozenset(a | b for a in one for b in other)


def _of_strings(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _strings(code: object, value: object) -> set[str] | None:
    """All strings that one part of a pattern stands for, or None when there are too many."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and all(c in (op.LITERAL,) for c, _ in value):
        return {chr(v).lower() for _, v in value}
    if code is op.SUBPATTERN:
        return _sequence_strings(value[-1])
    if code is op.BRANCH:
        found = [_sequence_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if code is op.MAX_REPEAT and value[1] == 1:
        found = _sequence_strings(value[2])
        return None if found is None else found | ({""} if value[0] == 0 else set())
    return None


def _sequence_strings(parts: object) -> set[str] | None:
    out = {""}
    for code, value in parts:
        more = _strings(code, value)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a, b in itertools.product(out, more)}
    return out


def _query(parts: object) -> Query:
    query, run = ANY, {""}
    for code, value in parts:
        more = _strings(code, value)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in itertools.product(run, more)}
            continue
        query, run = _both(query, _of_strings(run)), {""}
        if code is op.SUBPATTERN:
            query = _both(query, _query(value[-1]))
        elif code is op.BRANCH:
            query = _both(query, frozenset().union(*map(_query, value[1])))
        elif code is op.MAX_REPEAT and value[0] > 0:
            query = _both(query, _query(value[2]))
    return _both(query, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every match of ``pattern`` holds, as alternatives of sets.

    ``ANY`` when some match holds none for certain.
    """
    found = _query(parser.parse(pattern))
    return ANY if frozenset() in found else found
