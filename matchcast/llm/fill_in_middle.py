"""Fill-in-the-middle (FIM) examples: split each text in three and move the middle to the end.

Split points are chosen in characters or words but applied as UTF-8 byte offsets, without decoding
the text. A sparse index of the multibyte characters converts between character and byte offsets;
every character between its entries is one byte. The training method follows Bavarian et al. (2022).
"""

from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.arrays import lengths_to_offsets
from matchcast.llm.frames import doc_id, text
from matchcast.llm.tasks import make_text_udf
from matchcast.llm.texts import Texts

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_CUTS_SCHEMA = (
    "n_units long, prefix_chars long, middle_chars long, prefix_end int, middle_end int"
)


def _can_overlap(left: str, right: str) -> bool:
    suffix_overlaps = any(
        right.startswith(left[start:]) for start in range(1, len(left))
    )
    return suffix_overlaps or left != right and left in right


@dataclass(frozen=True)
class InfillingConfig:
    """The FIM rate, the percentage of FIM examples that are suffix-first, and the split unit.

    A ``word`` unit is a run of the letters A-Z and a-z, or any other single character. The three
    ``markers`` are the sentinel tokens that precede the prefix, the suffix and the middle.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    unit: Literal["word", "character"] = "word"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in ("word", "character"):
            raise ValueError(f"unknown unit {self.unit!r}")
        if len(set(self.markers)) != 3 or any(
            _can_overlap(left, right) for left in self.markers for right in self.markers
        ):
            raise ValueError(
                "it takes three markers that cannot overlap to restore a text"
            )


class MultibyteIndex(NamedTuple):
    """The byte and character offsets of the multibyte characters in valid UTF-8.

    ``excess[k]`` is the total number of continuation bytes in the first ``k`` such characters.
    """

    byte_starts: np.ndarray
    char_starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "MultibyteIndex":
        """Index an array of bytes. For ASCII the index is empty."""
        starts = np.flatnonzero(data >= 0xC0)
        excess = lengths_to_offsets(1 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0))
        return cls(starts, starts - excess[:-1], excess)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to character offsets."""
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert character offsets to byte offsets."""
        return (
            char_offsets + self.excess[np.searchsorted(self.char_starts, char_offsets)]
        )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix_chars, middle_chars, output`` per row (no shuffle).

    The two split points and the form are derived from the SHA-256 of the seed and the id, so reruns
    and duplicate rows give the same result; a null id is hashed as an empty string. ``psm`` emits
    prefix, suffix and middle, each after its marker, and ``spm`` emits the suffix first. Equal
    split points produce an empty middle.

    Texts that are null, empty, contain a marker or are not sampled stay ``plain``, with null
    lengths. Invalid UTF-8 is replaced with U+FFFD, and a long text can be split anywhere. Other
    columns are ignored, and empty input produces empty output.
    """

    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> list[np.ndarray]:
        draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
        return compute_split_points(Texts.of(texts), draws, config.unit)

    digest = F.sha2(F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id")), 256)
    draws = [F.conv(digest.substr(1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]
    is_plain = (F.col("text") == "") | (draws[2] % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= F.col("text").contains(marker)
    form = F.when(is_plain, PLAIN).when(
        draws[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST
    )
    split_points = make_text_udf(docs.sparkSession, find_splits, _CUTS_SCHEMA)(
        "text", *draws[:2]
    )
    rows = (
        docs.select(doc_id(), F.make_valid_utf8(text()).alias("text"))
        .select(
            "*", form.otherwise(PREFIX_FIRST).alias("form"), split_points.alias("cuts")
        )
        .select("doc_id", "text", "form", "cuts.*")
    )
    lengths = (
        F.when(F.col("form") != PLAIN, F.col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return rows.select(
        "doc_id",
        "n_units",
        "form",
        *lengths,
        _format_fim_output(config).alias("output"),
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from ``output`` and ``form``, using only the markers."""
    prefix_marker, suffix_marker, middle_marker = config.markers
    context = F.substring_index("output", middle_marker, 1)
    prefix = F.substring_index(
        F.substring_index(context, prefix_marker, -1), suffix_marker, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, suffix_marker, -1), prefix_marker, 1
    )
    restored = F.concat(prefix, F.substring_index("output", middle_marker, -1), suffix)
    return F.when(F.col("form") == PLAIN, F.col("output")).otherwise(restored)


def compute_split_points(
    texts: Texts, draws: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Compute two split points per text as ``draws % (n_units + 1)``.

    Returns the unit count, the prefix and middle lengths in characters, and their end byte offsets.
    """
    index = MultibyteIndex.of(texts.data)
    text_starts = texts.offsets[:-1]
    char_offsets = index.to_chars(texts.offsets)
    if unit == "word":
        starts = _word_starts(texts)
        n_units, unit_splits = _select_cut_indices(
            np.searchsorted(starts, texts.offsets), draws
        )
        byte_splits = starts[unit_splits]
        char_splits = index.to_chars(byte_splits)
    else:
        n_units, char_splits = _select_cut_indices(char_offsets, draws)
        byte_splits = index.to_bytes(char_splits)
    lengths = char_splits[0] - char_offsets[:-1], char_splits[1] - char_splits[0]
    return [n_units, *lengths, *(byte_splits - text_starts)]


def _select_cut_indices(
    unit_offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_units = np.diff(unit_offsets)
    return n_units, unit_offsets[:-1] + np.sort(draws % (n_units + 1), axis=0)


def _word_starts(texts: Texts) -> np.ndarray:
    """Return the byte offset of each word unit, followed by the end offset of the last text."""
    lower = texts.data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_start = np.append(texts.data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


def _format_fim_output(config: InfillingConfig) -> Column:
    """Assemble the FIM output from byte slices of the text.

    Slicing bytes avoids a scan for character boundaries, and the Python UDF only returns numbers.
    """
    text_bytes = F.col("text").cast("binary")
    bounds = F.lit(0), F.col("prefix_end"), F.col("middle_end"), F.length(text_bytes)
    prefix_marker, suffix_marker, middle_marker = config.markers
    prefix, middle, suffix = (
        F.concat(
            F.lit(marker), text_bytes.substr(start + 1, end - start).cast("string")
        )
        for marker, start, end in zip(
            (prefix_marker, middle_marker, suffix_marker), bounds, bounds[1:]
        )
    )
    return (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
