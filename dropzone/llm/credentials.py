"""Find credentials in texts, also those whose parts only mean something together.

Three kinds of findings count by themselves: values assigned to a secret's name
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).
Three weaker kinds turn up in harmless text too: names of accounts
(``identifier``), addresses of services (``endpoint``) and long mixed strings
(``opaque``).  A weak candidate is reported only with its counterpart: an
account or address near a secret, a mixed string near an account.  For that,
the candidates of a text are joined by interval: within one scope (a paragraph,
up to a blank line) and within ``REACH`` characters of each other.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH = 200
MASK = "[credential]"

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "endpoint", "opaque")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Settings often put a prefix before the name, as in DB_USER, spring.datasource.username or awsAccessKeyId.
_IDENTIFIER = re.compile(
    r"""(?:(?<![^\W_])|(?<=[a-z0-9])(?=[A-Z]))(?ai:user(?:[_.-]?(?:name|id))?|login|account|client[_.-]?id|access[_.-]?key(?:[_.-]?id)?)"""
    r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
)
_ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{32,}={0,2}")

_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_PARTNERS = {
    "identifier": ("assign", "hex", "opaque"),
    "endpoint": ("assign", "access", "hex"),
    "opaque": ("access", "identifier"),
}

FINDINGS = "array<struct<kind:string,start:int,end:int,partner:int>>"


def base_findings(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything that counts by itself."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def weak_candidates(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Candidates that need a counterpart; those inside a base finding are left out."""
    found = [(m.start(), m.end(), kind) for kind, pattern in (("identifier", _IDENTIFIER), ("endpoint", _ENDPOINT)) for m in pattern.finditer(text)]
    for m in _OPAQUE.finditer(text):
        value = m[0]
        if any(c.isdigit() for c in value) and value.lower() != value and value.upper() != value:
            found.append((m.start(), m.end(), "opaque"))
    ordered = sorted(base)
    starts = [b[0] for b in ordered]
    reach = [0]
    for b in ordered:
        reach.append(max(reach[-1], b[1]))
    return [f for f in found if f[1] > reach[bisect_left(starts, f[0] + 1)]]


def linked_findings(text: str) -> list[dict]:
    """All findings of a text by start and kind; ``partner`` is where the nearest counterpart of a weak one starts."""
    base = base_findings(text)
    weak = weak_candidates(text, base) if base or _IDENTIFIER.search(text) else []
    found = [(start, KINDS.index(kind), end, None) for start, end, kind in base]
    if weak:
        breaks = [m.start() for m in re.finditer(r"\n[\x20\t\r]*\n", text)]
        by_kind = {k: sorted(x for x in (*base, *weak) if x[2] == k) for k in KINDS}
        starts = {k: [x[0] for x in v] for k, v in by_kind.items()}
        for start, end, kind in weak:
            near = []
            for other in _PARTNERS[kind]:
                at = bisect_left(starts[other], start)
                near += by_kind[other][max(0, at - 1) : at + 1]  # findings of a kind don't overlap: the neighbours are the nearest
            gaps = [(max(start, s) - min(end, e), s) for s, e, _ in near if bisect_left(breaks, start) == bisect_left(breaks, s)]
            if gaps and min(gaps)[0] <= REACH:
                found.append((start, KINDS.index(kind), end, min(gaps)[1]))
    return [{"kind": KINDS[k], "start": s, "end": e, "partner": p} for s, k, e, p in sorted(found, key=lambda f: f[:3])]


def credentials(text: Column) -> Column:
    """Findings in a text column, as an array of kind, start, end and partner; null and empty texts have none."""

    def find(texts: pa.Array) -> pa.Array:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("partner", pa.int32())]))
        return pa.array([linked_findings(t.as_py() or "") for t in texts], kinds)

    return F.arrow_udf(find, FINDINGS)(text.cast("string"))


def masked(text: str | None) -> str | None:
    """The text with every finding replaced by a mask; overlapping findings share one."""
    parts, end = [], 0
    for f in linked_findings(text or ""):
        if f["start"] >= end:
            parts += [text[end : f["start"]], MASK]
        end = max(end, f["end"])
    return "".join([*parts, text[end:]]) if parts else text


def without_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with all credentials in ``text`` masked and ``n_chars``, where there is such a column, counted again."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    changed = docs.withColumn("text", F.arrow_udf(mask, "string")(F.col("text").cast("string")))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
