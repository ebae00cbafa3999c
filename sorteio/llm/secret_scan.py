"""Secrets in texts, also behind layers of encoding.

A text is scanned as it stands. Then every encoded stretch in it (percent
escapes, backslash escapes, base64, and compressed data inside base64) is
unwrapped into a new layer, which is scanned and unwrapped in turn until no
layer yields a new one. Every position of a layer remembers the stretch of the
original text it came from, so each finding is reported as a span of that text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Generator, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sorteio.llm.text_bytes import in_small_batches

# What counts as a secret, and from how many characters on.
PATTERNS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
# Long enough runs only: the shorter ones are dropped after matching anyway.
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_HINT = re.compile(r"(?ai:pass|secret|token|key)")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\})+")
_ONE_ESCAPE = re.compile(r"\\(?:x|u|U)\{?([0-9A-Fa-f]+)\}?")
# Base64, also wrapped over lines; a line break may itself be escaped.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{_BREAK}[A-Za-z0-9+/_-]+)*={{0,2}}")
_LINE = re.compile(rf"(?:{_BREAK})?([A-Za-z0-9+/_-]+)")
_STANDARD = str.maketrans("-_", "+/")
# Stretches of other bytes that can hold a secret, and beginnings of compressed data.
_ASCII = re.compile(rb"[\t\n\r\x20-\x7e]{16,}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
_CHUNK_BYTES = 1 << 18
# None of these stands within an encoded stretch; open secrets across one are met again in the overlap.
_CUTS = b".,;:()<>|\"&!?"
_OVERLAP = 4096

Span = tuple[str, int, int]


def find(text: str) -> list[Span]:
    """Secrets that stand openly in a text, by start, then in the order of ``KINDS``."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not _ASSIGN_HINT.search(text) or kind == "access" and "AKIA" not in text:
            continue
        for m in (_HEX_RUN if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end()))
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


class _Layer:
    """A decoded text and, for runs of its characters, where they stand in the original.

    ``runs`` lists ``(first character, original start, original end)``; where the
    original stretch is as long as the run, its characters map one to one.
    """

    def __init__(self, text: str, runs: list[tuple[int, int, int]]):
        self.text, self.runs = text, runs
        self._firsts = [r[0] for r in runs]

    def _run(self, i: int) -> tuple[int, int, int, bool]:
        k = bisect_right(self._firsts, i) - 1
        first, start, end = self.runs[k]
        after = self._firsts[k + 1] if k + 1 < len(self.runs) else len(self.text)
        return first, start, end, after - first == end - start

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The original stretch of characters ``start`` to ``end``."""
        first, a, _, exact = self._run(start)
        last, b, c, exact_end = self._run(end - 1)
        return a + start - first if exact else a, b + end - last if exact_end else c


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and sum(c.isprintable() or c in "\t\n\r" for c in text) >= 0.95 * len(text) else None


def _unpacked(data: bytes, left: list[int]) -> Iterator[bytes]:
    """Gzip, zlib, bzip2 or xz data unpacked in chunks, all of its members; nothing for other data.

    Damaged or cut data is unpacked as far as it goes. ``left`` is given the number of bytes not used.
    """
    try:
        while data:
            left[:] = [len(data)]
            if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and (data[0] << 8 | data[1]) % 31 == 0:
                member = zlib.decompressobj(47)
            elif data[:3] == b"BZh":
                member = bz2.BZ2Decompressor()
            elif data[:6] == b"\xfd7zXZ\x00":
                member = lzma.LZMADecompressor()
            else:
                return
            while not member.eof:
                chunk = member.decompress(data, _CHUNK_BYTES)
                data = getattr(member, "unconsumed_tail", b"")  # the other two keep what they have not used
                left[:] = [len(data)]
                if chunk:
                    yield chunk
                elif not data and not member.eof:
                    return
            data = member.unused_data.lstrip(b"\0")
        left[:] = [0]
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass


def _pieces(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The chunks joined to overlapping pieces of about ``size`` bytes, cut between encoded stretches and characters."""
    held = bytearray()

    def whole(i: int) -> int:
        while 0 < i < len(held) and held[i] & 0xC0 == 0x80:
            i -= 1
        return max(i, 0)

    for chunk in chunks:
        held += chunk
        if len(held) >= size + _OVERLAP:
            cut = max(held.rfind(c) for c in _CUTS) + 1
            if cut <= 2 * _OVERLAP:  # one stretch longer than a piece
                cut = len(held)
                while cut > len(held) - 4 and held[cut - 1] & 0xC0 == 0x80:
                    cut -= 1
                cut -= held[cut - 1] >= 0xC0
            yield bytes(held[:cut])
            del held[:whole(cut - _OVERLAP)]
    if held:
        yield bytes(held)


def _replaced(layer: _Layer, pattern: re.Pattern, decode) -> _Layer | None:
    """The layer with each match of ``pattern`` decoded in place; None if nothing changes."""
    parts, runs, size, at = [], [], 0, 0
    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        if new is None or new == m[0]:
            continue
        runs += [(size + first - at, start, end) for first, start, end in _slices(layer, at, m.start())]
        parts += [layer.text[at:m.start()], new]
        size += m.start() - at
        if new:
            runs.append((size, *layer.origin(m.start(), m.end())))
        size += len(new)
        at = m.end()
    if not parts:
        return None
    runs += [(size + first - at, start, end) for first, start, end in _slices(layer, at, len(layer.text))]
    return _Layer("".join(parts) + layer.text[at:], runs)


def _slices(layer: _Layer, a: int, b: int) -> Iterator[tuple[int, int, int]]:
    """The runs of characters ``a`` to ``b`` of a layer."""
    while a < b:
        k = bisect_right(layer._firsts, a) - 1
        after = layer._firsts[k + 1] if k + 1 < len(layer.runs) else len(layer.text)
        stop = min(after, b)
        yield a, *layer.origin(a, stop)
        a = stop


def _unpercent(text: str) -> str:
    """The text of percent codes; bytes that are no text become U+FFFD and hide nothing around them."""
    return binascii.unhexlify(text.replace("%", "")).decode("utf-8", "replace")


def _unescape(text: str) -> str:
    """The text of Unicode escapes; codes that are no character, such as half a surrogate pair, become U+FFFD."""
    codes = [min(int(c, 16), 0x110000) for c in _ONE_ESCAPE.findall(text)]
    whole = "".join("\ufffd" if c > 0x10FFFF else chr(c) for c in codes)
    return whole.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _from_base64(layer: _Layer, lines: list[tuple[int, int]], end: int, size: int) -> Iterator[_Layer]:
    """What the base64 on some lines of a layer holds; ``end`` is where its padding ends.

    If it makes no sense as a whole, a path or a name may stand before it, which
    puts it out of step. So it is read from each of the first four characters,
    and the readable parts count.
    """
    run = "".join(layer.text[a:b] for a, b in lines).translate(_STANDARD)
    if run.isalpha() and (run.islower() or run.isupper()):
        return
    firsts = [0, *accumulate(b - a for a, b in lines)]

    def place(i: int) -> int:
        k = bisect_right(firsts, i, hi=len(lines)) - 1
        return lines[k][0] + i - firsts[k]

    def mapped(data: bytes, text: str, shift: int, first: int, last: int) -> _Layer:
        """Bytes ``first`` to ``last`` as a layer whose characters come from their lines."""
        start, stop = shift + first * 4 // 3, shift - (-last * 4 // 3)
        cuts = {i for i in firsts[bisect_right(firsts, start):-1] if i < stop}
        if shift or first or last < len(data):  # what stands before a separator may not belong to it
            cuts |= {i for i in range(start + 1, min(start + 24, stop)) if (i - shift) % 4 == 0 and run[i - 1] in "+/"}
        bounds, runs, at, done = [start, *sorted(cuts), stop], [], 0, first
        decoder = codecs.getincrementaldecoder("utf-8")()
        for a, b in zip(bounds, bounds[1:]):
            upto = last if b == stop else min(max((b - shift) * 3 // 4, done), last)
            n = len(decoder.decode(data[done:upto]))
            if n:
                runs.append((at, *layer.origin(place(a), end if b >= len(run) else place(b - 1) + 1)))
            at, done = at + n, upto
        return _Layer(text, runs)

    def unpacked(data: bytes, first: int, left: list[int]) -> Generator[_Layer, None, bool]:
        """The layers of compressed data; returns whether it was such."""
        packed = False
        for piece in _pieces(_unpacked(data, left), size):
            packed = True
            if text := _readable(piece):
                yield _Layer(text, [(0, *layer.origin(place(first), end))])
        return packed

    for shift in (None, 0, 1, 2, 3):
        part = run[shift or 0:]
        if len(part) % 4 == 1:
            if shift is None:
                continue
            part = part[:-1]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        if shift is None:
            if (yield from unpacked(data, 0, [])):
                return
            if text := _readable(data):
                yield mapped(data, text, 0, 0, len(data))
                return
            continue
        for m in _ASCII.finditer(data):
            yield mapped(data, m[0].decode(), shift, m.start(), m.end())
        at = 0
        while m := _PACKED.search(data, at):
            at, first = m.start() + 1, shift + m.start() // 3 * 4
            if m.start() % 3 == 0 and (m.start() == 0 or run[first - 1] in "+/" or first in firsts):
                left: list[int] = []
                if (yield from unpacked(data[m.start():], first, left)):
                    at = max(at, len(data) - left[0])


def _unwrapped(layer: _Layer, size: int) -> Iterator[_Layer]:
    """The layers directly under one."""
    for sign, pattern, decode in (("%", _PERCENT, _unpercent), ("\\", _ESCAPE, _unescape)):
        if sign in layer.text and (new := _replaced(layer, pattern, decode)):
            yield new
    for m in _BASE64.finditer(layer.text):
        lines = [line.span(1) for line in _LINE.finditer(layer.text, m.start(), m.end())]
        for a, b in lines:
            if b - a >= 16:
                yield from _from_base64(layer, [(a, b)], m.end() if b == lines[-1][1] else b, size)
        if len(lines) > 1:
            yield from _from_base64(layer, lines, m.end(), size)


def scan(text: str | None, piece_bytes: int = 1 << 24) -> tuple[list[Span], list[Span]]:
    """The open secrets of a text, and all of its secrets with the decoded ones.

    Spans count code points, end exclusive. A layer met before, through whatever
    path, is not unwrapped again, so encodings that lead back to themselves end.
    Compressed data is unpacked and scanned in pieces of about ``piece_bytes``, one
    at a time, which bounds the memory that a hostile text can take.
    """
    text = text or ""
    base = find(text)
    found = set(base)
    if "%" in text or "\\" in text or _BASE64.search(text):
        work = [_unwrapped(_Layer(text, [(0, 0, len(text))]), piece_bytes)]
        seen = {hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()}
        while work:
            layer = next(work[-1], None)
            if layer is None:
                work.pop()
                continue
            # The same content elsewhere in the text is another finding.
            place = f"{layer.runs[0][1]}:{layer.runs[-1][2]}:".encode()
            key = hashlib.sha256(place + layer.text.encode("utf-8", "surrogatepass")).digest()
            if key not in seen:
                seen.add(key)
                found.update((kind, *layer.origin(a, b)) for kind, a, b in find(layer.text))
                work.append(_unwrapped(layer, piece_bytes))
    return base, sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """The text with every span, and spans that overlap as one, replaced by ``mark``."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        results = [scan(t) for t in texts]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            **{f"n_{kind}": pa.array([sum(s[0] == kind for s in base) for base, _ in results], pa.int64()) for kind in KINDS},
            "base_spans": pa.array([_joined(base) for base, _ in results]),
            "spans": pa.array([_joined(spans) for _, spans in results]),
        })


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``; other columns are not read).

    Spans read ``kind:start:end``, comma-joined. ``n_<kind>`` and ``base_spans``
    tell of the open secrets, ``spans`` of the encoded ones as well. A null text
    counts as empty; repeated rows give repeated results.
    """
    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_scan_batches, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by a mark."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t, scan(t)[1]) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return in_small_batches(docs).mapInArrow(clean, docs.schema)
