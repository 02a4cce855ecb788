"""Finding credentials in text, including those that give themselves away only as a whole.

A credential has up to three parts: an identifier, a secret and an endpoint. Some forms are telling
by themselves. Others, such as a user name, a host or a random-looking word, are everywhere. Those
weak candidates are reported only if an interval join finds a complementary part close by in the
same scope, which is a paragraph. No scope crosses a row, so the join needs no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterlint.llm.tasks import text_function

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Kind:
    """One form of a part: the leftmost non-overlapping matches of `pattern` that `accepts` passes.

    The pattern must suit both RE2 and Python. The part is the match's `group`. A kind that `needs`
    some roles is weak, and is reported only beside a part with one of them.
    """

    name: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool
    group: int = 0


def _has_long_value(match: re.Match) -> bool:
    return len(match[2]) >= 6


def _looks_random(match: re.Match) -> bool:
    return all(
        re.search(characters, match[0]) for characters in ("[0-9]", "[A-Z]", "[a-z]")
    )


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_LOGIN_URL = r"://([^\s:/@]{1,128}):([^\s/@]{1,256})@"
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"

KINDS = (
    Kind(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)",
        accepts=_has_long_value,
    ),
    Kind("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Kind("hex", SECRET, "[0-9a-f]{24,}"),
    Kind("opaque", SECRET, "[A-Za-z0-9+/_-]{24,}={0,2}", (IDENTIFIER,), _looks_random),
    Kind(
        "passcode",
        SECRET,
        rf"""(?i)(?:\b|_)(?:password|passwd|pass|pwd|pin){_IS}([^\s"',;]{{3,}})""",
        (IDENTIFIER, ENDPOINT),
        group=1,
    ),
    Kind("url_password", SECRET, _LOGIN_URL, (IDENTIFIER,), group=2),
    Kind("url_user", IDENTIFIER, _LOGIN_URL, (SECRET,), group=1),
    Kind(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:user(?:_?name|_?id)?|uid|login|client_?id|key_?id){_IS}([\w@.-]{{2,}})",
        (SECRET,),
        group=1,
    ),
    Kind(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]+@)?|(?:\b|_)(?:host|server){_IS}(?:\w+://)?){_HOST}",
        (SECRET,),
        group=1,
    ),
)

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_FINDINGS = (
    "array<struct<kind: string, role: string, start: long, end: long, linked: boolean>>"
)
_FINDING = pa.struct(
    [
        ("kind", pa.string()),
        ("role", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("linked", pa.bool_()),
    ]
)


class _Part(NamedTuple):
    start: int
    end: int
    kind: Kind


def scan_credentials(
    docs: DataFrame, reach: int = 200, kinds: Sequence[Kind] = KINDS
) -> DataFrame:
    """Add `findings` in each whole `text`, replacing a column of that name.

    A finding is `(kind, role, start, end, linked)`, in code points with the end exclusive. They are
    ordered by start, then as in `kinds`. `linked` says that a complementary part lies in the same
    paragraph, at most `reach` characters away: a secret complements the other two roles, and they
    complement it. A weak candidate that overlaps a strong finding adds nothing and is left out.

    A null or empty text has no findings. Every row is returned, repeated ones too.
    """
    scan = partial(_scan_slice, reach=reach, kinds=kinds)
    return docs.withColumn(
        "findings", text_function(docs.sparkSession, scan, _FINDINGS)("text")
    )


class _Intervals:
    """The sorted side of an interval join."""

    def __init__(self, parts: Iterable[_Part]):
        parts = list(parts)
        self._starts = [part.start for part in parts]
        self._furthest_ends = list(accumulate((part.end for part in parts), max))

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_right(self._starts, end - 1)
        return before > 0 and self._furthest_ends[before - 1] > start


def _scan_slice(texts: pa.Array, reach: int, kinds: Sequence[Kind]) -> pa.Array:
    """RE2 picks the few texts that hold a kind at all, and only those are searched for offsets."""
    found = [[] for _ in range(len(texts))]
    for kind in kinds:
        pattern = re.compile(kind.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, kind.pattern)
        ).to_pylist():
            matches = filter(kind.accepts, pattern.finditer(texts[row].as_py()))
            found[row] += [_Part(*match.span(kind.group), kind) for match in matches]
    findings = [
        parts and _link(text.as_py(), parts, reach) for text, parts in zip(texts, found)
    ]
    return pa.array(findings, pa.list_(_FINDING))


def _link(text: str, parts: list[_Part], reach: int) -> list[tuple]:
    scopes = [0, *(gap.end() for gap in _SCOPE_BREAK.finditer(text)), len(text) + 1]
    parts = sorted(parts, key=lambda part: part.start)
    strong = _Intervals(part for part in parts if not part.kind.needs)
    parts = [
        part for part in parts if not (part.kind.needs and strong.overlap(*part[:2]))
    ]
    by_role = {
        role: _Intervals(part for part in parts if part.kind.role == role)
        for role in (IDENTIFIER, ENDPOINT)
    }

    def is_linked(part: _Part) -> bool:
        scope = bisect_right(scopes, part.start)
        start = max(part.start - reach - 1, scopes[scope - 1])
        end = min(part.end + reach + 1, scopes[scope])
        complement = (IDENTIFIER, ENDPOINT) if part.kind.role == SECRET else (SECRET,)
        return any(
            by_role[role].overlap(start, end) for role in part.kind.needs or complement
        )

    def is_reported(part: _Part) -> bool:
        return not part.kind.needs or is_linked(part)

    # Only a secret that is itself reported can vouch for a name or a host.
    by_role[SECRET] = _Intervals(
        p for p in parts if p.kind.role == SECRET and is_reported(p)
    )
    return [
        (part.kind.name, part.kind.role, part.start, part.end, is_linked(part))
        for part in filter(is_reported, parts)
    ]
