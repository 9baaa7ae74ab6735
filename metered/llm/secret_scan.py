"""Secrets in texts, also under nested encodings.

A text is a first layer. Each layer is searched for secrets and for encoded
parts: URL and Unicode escapes are decoded in place, so a secret keeps its
surroundings, and base64 parts, unpacked if compressed, become layers of
their own. New layers join a worklist until nothing new appears; a layer
seen before at the same place is not taken again, which also ends cycles.
Every character remembers the span of the document it came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: A line break between the lines of a wrapped base64 part, also as written in JSON.
BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_CODE, _END = "[A-Za-z0-9+/_-]", r"""(?=={0,2}[ \t"',;)]*(?:\r?\n|\\[rn]|\Z))"""
BASE64 = re.compile(rf"(?:(?<!{_CODE}){_CODE}{{4,}}+(?:{BREAK.pattern}(?:{_CODE}{{4,}}+|{_CODE}{{2,3}}(?==)){_END})+|{_CODE}{{16,}})={{0,2}}")
#: All secrets and encodings are ASCII, and none is shorter.
READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{14,}")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Unpacked data is searched in chunks of this size, so a crafted part cannot fill the memory.
CHUNK_BYTES = 64 << 20
#: What neighbouring chunks share, so that nothing up to this length is cut.
OVERLAP_BYTES = 1 << 20


class Layer(NamedTuple):
    text: str
    starts: np.ndarray | None  # per character: where it starts in the document; None: the document itself
    ends: np.ndarray | None


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret written openly in ``text``."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _decoded_escape(part: str) -> str | None:
    if part[0] == "%" or part[1] == "x":
        step = 3 if part[0] == "%" else 4
        raw = bytes(int(part[i + step - 2:i + step], 16) for i in range(0, len(part), step))
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return raw.decode("latin-1")
    units = b"".join(int(part[i + 2:i + 6], 16).to_bytes(2, "big") for i in range(0, len(part), 6))
    return units.decode("utf-16-be", errors="replace")


def _without_escapes(layer: Layer) -> Layer | None:
    """The layer with all its URL and Unicode escapes decoded in place."""
    matches = list(ESCAPES.finditer(layer.text)) if "%" in layer.text or "\\" in layer.text else []
    if not matches:
        return None
    starts = layer.starts if layer.starts is not None else np.arange(len(layer.text))
    ends = layer.ends if layer.ends is not None else np.arange(1, len(layer.text) + 1)
    text, first, last, at = [], [], [], 0
    for m in matches:
        new = _decoded_escape(m.group())
        text += [layer.text[at:m.start()], new]
        first += [starts[at:m.start()], np.full(len(new), starts[m.start()])]
        last += [ends[at:m.start()], np.full(len(new), ends[m.end() - 1])]
        at = m.end()
    return Layer("".join([*text, layer.text[at:]]), np.concatenate([*first, starts[at:]]),
                 np.concatenate([*last, ends[at:]]))


def _unpacked(raw: memoryview) -> Iterator[tuple[bytes, int, bool]]:
    """The content of gzip or zlib data in overlapping chunks, how many bytes of ``raw`` were read, and whether that is all.

    Data goes in byte by byte, so all that comes before an error is kept.
    """
    stream, out, read = zlib.decompressobj(wbits=47), bytearray(), 0
    while read < len(raw) and not stream.eof:
        try:
            out += stream.decompress(raw[read:read + 1])
        except zlib.error:
            break
        read += 1
        if len(out) >= CHUNK_BYTES:
            yield bytes(out), read, stream.eof
            del out[:-OVERLAP_BYTES]
    if out:
        yield bytes(out), read, stream.eof


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """What the layer's base64 parts hold, where that is text or compressed.

    Lines that may be one wrapped part are read together and one by one.
    """
    for m in BASE64.finditer(layer.text):
        stop = m.end() - (len(m.group()) - len(m.group().rstrip("=")))
        breaks = [b.span() for b in BREAK.finditer(layer.text, m.start(), stop)]
        lines = [np.arange(a, b) for a, b in zip([m.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), stop])]
        if len(lines) > 1:
            yield from _decoded_layers(layer, np.concatenate(lines), np.cumsum([len(x) for x in lines]), m.end())
        for line in lines:
            if len(line) >= 16:
                yield from _decoded_layers(layer, line, np.array([len(line)]), m.end() if line[-1] == stop - 1 else int(line[-1]) + 1)


def _decoded_layers(layer: Layer, places: np.ndarray, line_ends: np.ndarray, end: int) -> Iterator[Layer]:
    """What base64 characters at ``places`` of the layer hold; with their padding they reach to ``end``.

    The part may begin anywhere, as other text can touch it: all four
    alignments are read.
    """
    code = "".join(layer.text[a:b] for a, b in zip(places[[0, *line_ends[:-1]]].tolist(), (places[line_ends - 1] + 1).tolist()))
    code = code.replace("-", "+").replace("_", "/")
    first = lambda i: int(places[i] if layer.starts is None else layer.starts[places[i]])
    joints = None
    for shift in range(4):
        part = code[shift:]
        part = part[:len(part) - (len(part) % 4 == 1)]
        raw = base64.b64decode(part + "=" * (-len(part) % 4))
        done = 0
        for m in PACKED.finditer(raw):
            if m.start() < done:
                continue
            for content, read, whole in _unpacked(memoryview(raw)[m.start():]):
                at = m.start() + read
                done = at if whole else done
                last = end - 1 if at == len(raw) else places[shift + -(-at * 4 // 3) - 1]
                yield Layer(content.decode("latin-1"), np.broadcast_to(first(shift + m.start() * 4 // 3), len(content)),
                            np.broadcast_to(int(last) + 1 if layer.ends is None else int(layer.ends[last]), len(content)))
        for m in READABLE.finditer(raw):
            a, b = m.span()
            if b < len(raw):
                # Behind the part's real end, up to three bytes can look readable by chance.
                if joints is None:
                    joints = np.union1d(line_ends, [i for i, c in enumerate(code) if c in "+/"])
                near = joints[np.searchsorted(joints, shift + (b - 3) * 4 // 3):]
                if len(near) and near[0] < shift + b * 4 // 3:
                    real = max(a, int(near[0] - shift) * 3 // 4)
                    if len(plain_secrets(raw[a:real].decode("ascii"))) == len(plain_secrets(raw[a:b].decode("ascii"))):
                        b = real
            at = np.arange(a, b)
            # Three bytes stand for four characters: place every byte in the part.
            starts, ends = places[shift + at * 4 // 3], places[shift + -(-(at + 1) * 4 // 3) - 1]
            yield Layer(raw[a:b].decode("ascii"), *((starts, ends + 1) if layer.starts is None else (layer.starts[starts], layer.ends[ends])))


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _is_new(layer: Layer, places: dict[bytes, list[tuple[int, int]]]) -> bool:
    """Whether the layer's text was not yet taken from this part of the document; notes it in ``places``."""
    start, end = int(layer.starts[0]), int(layer.ends[-1])
    taken = places.setdefault(_digest(layer.text), [])  # disjoint, in order
    at = bisect_left(taken, (end,))
    if at and taken[at - 1][1] > start:
        return False
    taken.insert(at, (start, end))
    return True


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    inner = _without_escapes(layer)
    return chain(_base64_layers(layer), [inner] if inner else [])


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) of every secret in the text or below its encodings.

    Spans are code points of ``text``, ordered by start, kind and end. A
    secret that is found plainly is not repeated for deeper layers; of
    decoded ones of a kind that start at one place, the longest counts.
    """
    spans = {span: True for span in plain_secrets(text)}
    decoded: dict[tuple[str, int], int] = {}
    places, layer = {_digest(text): [(0, len(text))]}, Layer(text, None, None)
    work = [_inner_layers(layer)]
    while work:  # depth first, so that few layers are held at a time
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and _is_new(layer, places):
            for kind, a, b in plain_secrets(layer.text):
                start, end = int(layer.starts[a]), int(layer.ends[b - 1])
                decoded[kind, start] = max(end, decoded.get((kind, start), 0))
            work.append(_inner_layers(layer))
    for (kind, start), end in decoded.items():
        spans.setdefault((kind, start, end), False)
    order = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [(*span, spans[span]) for span in order]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "plain"), s)) for s in find_secrets(text.as_py() or "")]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """All secrets of every document.

    ``documents`` needs doc_id and text; other columns are ignored. Returns
    one row per input row: doc_id and secrets, an array of (kind, start, end,
    plain) in code points of the text; plain is false where the secret shows
    only after decoding. Null and empty texts have none.
    """
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int,plain:boolean>>"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document, the number of plain secrets of each kind, their hash and all spans.

    Spans are written kind:start:end, comma-joined in order of start, then
    kind: base_sha256 covers the plain ones, spans lists all.
    """
    plain = F.filter("secrets", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scan_secrets(documents).select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                                          listed("secrets").alias("spans"))
