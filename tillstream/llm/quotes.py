"""Split a plain-text message into original and quoted text, and hash the passages of both."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

from xxhash import xxh64_intdigest

_QUOTE_MARKER_PATTERN = re.compile(r"(?:[ \t]*>)+ ?")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,100}:\s*$", re.IGNORECASE
)
_ORIGINAL_MESSAGE_PATTERN = re.compile(
    r"\s*-{2,} ?Original Message ?-{2,}\s*", re.IGNORECASE
)
_QUOTED_HEADER_PATTERN = re.compile(r"(?:From|Sent|Date|To|Cc|Subject):")
_CJK_TERMINATORS = "。｡！？"
_NON_ASCII_PUNCTUATION_PATTERN = re.compile(r"[^\x00-\x7f\w]")

_TERMINATOR_TABLE = bytes.maketrans(b".?\t", b"!! ")
_PUNCTUATION_TO_SPACE_TABLE = re.sub(rb"[^\w.\n\x80-\xff]", b" ", bytes(range(256)))


def split_by_quote_level(text: str) -> dict[int, list[str]]:
    """Group lines by quote level and strip their markers. Level 0 is unquoted; empty lines separate paragraphs.

    Each leading `>` adds a level, and an "Original Message" separator adds one to everything after it. Separators,
    the headers copied below them and attribution lines like "Ann wrote:" that introduce a deeper quote are dropped.
    """
    lines = []
    separator_counts = defaultdict(int)
    in_headers = False
    for line in text.splitlines():
        markers = _QUOTE_MARKER_PATTERN.match(line)
        marker_depth, line = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if _ORIGINAL_MESSAGE_PATTERN.fullmatch(line):
            separator_counts[marker_depth] += 1
            in_headers = True
        elif not (in_headers := in_headers and _QUOTED_HEADER_PATTERN.match(line)):
            separator_depth = (
                sum(
                    count
                    for depth, count in separator_counts.items()
                    if depth <= marker_depth
                )
                if separator_counts
                else 0
            )
            lines.append((marker_depth + separator_depth, line.rstrip()))

    lines_by_level = defaultdict(list)
    next_level = None
    next_nonempty_level = 0
    for level, line in reversed(lines):
        level_lines = lines_by_level[level]
        if level_lines and level_lines[-1] and (level != next_level or not line):
            level_lines.append("")
        if line:
            if next_nonempty_level <= level or not _ATTRIBUTION_PATTERN.search(
                line[-200:]
            ):
                level_lines.append(line)
            next_nonempty_level = level
        next_level = level
    return {
        level: "\n".join(reversed(level_lines)).strip("\n").split("\n")
        for level, level_lines in lines_by_level.items()
        if any(level_lines)
    }


def hash_passages(
    lines_by_level: dict[int, list[str]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (level, hash, word count) for the distinct passages of each level, normalized to case-folded words.

    Passages are sentences and paragraphs, which are unaffected by line rewrapping, plus individual level 0 lines,
    which replies may quote on their own. Each level concatenated with the next deeper one is also a passage, to
    distinguish identical replies to different messages.
    """
    passages_by_level, text_by_level = {}, {}
    for level, lines in lines_by_level.items():
        text = _normalize_text("\n".join(lines))
        sentences_by_paragraph = [
            _pieces(paragraph.replace(b"\n", b" "), b".")
            for paragraph in text.split(b"\n\n")
        ]
        paragraphs = list(filter(None, map(b" ".join, sentences_by_paragraph)))
        passages_by_level[level] = set(paragraphs).union(
            *sentences_by_paragraph,
            _pieces(text.replace(b".", b" "), b"\n") if level == 0 else (),
        )
        text_by_level[level] = b" ".join(paragraphs)
    for level, passages in passages_by_level.items():
        if text_by_level[level] and text_by_level.get(level + 1):
            passages.add(text_by_level[level] + b" >" + text_by_level[level + 1])
        yield from [
            (level, xxh64_intdigest(passage) >> 1, passage.count(b" ") + 1)
            for passage in passages
        ]


def _normalize_text(text: str) -> bytes:
    """Return case-folded UTF-8 with newlines kept, sentence terminators as `.` and other punctuation as spaces."""
    for terminator in _CJK_TERMINATORS:
        text = text.replace(terminator, ". ")
    text = unicodedata.normalize("NFKC", text).casefold()
    data = (
        (text if text.isascii() else _NON_ASCII_PUNCTUATION_PATTERN.sub("-", text))
        .encode()
        .translate(_TERMINATOR_TABLE)
    )
    return (
        data.replace(b"! ", b".")
        .replace(b"!\n", b".\n")
        .translate(_PUNCTUATION_TO_SPACE_TABLE)
    )


def _pieces(text: bytes, separator: bytes) -> list[bytes]:
    """Collapse repeated spaces, split on `separator` and return the stripped, non-empty parts."""
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return list(filter(None, map(bytes.strip, text.split(separator))))
