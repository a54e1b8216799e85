"""Unoptimized single-machine reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import re
from collections.abc import Iterable

from turnsmith.functions.chat import MARKERS
from turnsmith.functions.stemming import porter_stem


def log_lines(content: bytes | None) -> list[tuple[int, str]]:
    lines = re.split("\r\n|\r|\n", (content or b"").decode(errors="replace"))
    return [
        (line_no, line.strip()) for line_no, line in enumerate(lines) if line.strip()
    ]


def utterances(log_files: Iterable[tuple]) -> list[tuple]:
    return [
        (path, line_no, *(line.split("\t", 3) + ["", "", ""])[:4])
        for path, content, *_ in log_files
        for line_no, line in log_lines(content)
    ]


def csv_texts(csv_text: str | None) -> list[str | None] | None:
    """Return the text column of a CSV export, or None if the export is invalid."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(csv_text or "", newline=""), strict=True)
        )
        text_index = header.index("full_text" if "full_text" in header else "text")
    except (csv.Error, ValueError):
        return None
    return [
        record[text_index] or None if text_index < len(record) else None
        for record in records
    ]


def export_records(export_files: Iterable[tuple]) -> list[tuple]:
    """Return (file_path, record_no, split, text) tuples in file order."""
    return [
        (path, record_no, split, text)
        for path, split, csv_text in sorted(export_files)
        for record_no, text in enumerate(csv_texts(csv_text) or [])
    ]


def token_ids(text: str, vocabulary: dict[bytes, int]) -> list[int]:
    ids = []
    for part in re.split("(" + "|".join(map(re.escape, MARKERS)) + ")", text):
        if part in MARKERS:
            ids.append(256 + MARKERS.index(part))
            continue
        for chunk in re.split("(?= )", part):
            tokens = [bytes([byte]) for byte in chunk.encode()]
            while merges := [
                (vocabulary[left + right], i)
                for i, (left, right) in enumerate(zip(tokens, tokens[1:]))
                if left + right in vocabulary
            ]:
                _, i = min(merges)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            ids += [
                vocabulary[token] if len(token) > 1 else token[0] for token in tokens
            ]
    return ids


def lcs_length(left: list[str], right: list[str]) -> int:
    prev_row = [0] * (len(right) + 1)
    for left_token in left:
        row = [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[j])
            )
        prev_row = row
    return prev_row[-1]


def rouge_l(reference: str, prediction: str) -> tuple[int, int, int, float]:
    """Return the reference and prediction token counts, the LCS length and the ROUGE-L F1 score."""
    ref_tokens, pred_tokens = (
        [
            porter_stem(token) if len(token) > 3 else token
            for token in re.findall("[a-z0-9]+", text.lower())
        ]
        for text in (reference, prediction)
    )
    lcs = lcs_length(ref_tokens, pred_tokens)
    return (
        len(ref_tokens),
        len(pred_tokens),
        lcs,
        2 * lcs / (len(ref_tokens) + len(pred_tokens)) if lcs else 0.0,
    )
