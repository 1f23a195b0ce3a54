"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full windows; what is left of each goes into one of a
fixed number of open windows per partition, the one it fills best.  When none
has room and all are in use, the fullest is closed.  The windows still open at
the end of each partition are packed once more across partitions.

Tokens are never exchanged: rows carry a piece's place and checksum.  Every
document ends with the separator id, so null and empty texts give one piece of
one token.  Repeated rows are packed once each.
"""

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.sources.storage import shared_dir

WINDOW = 1024
OPEN_WINDOWS = 64
SEPARATOR = 0
#: Leftover pieces that one task packs.
LEFTOVERS = 20_000
#: How byte-level BPE splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, open boolean"
)
COLUMNS = [field.split()[0] for field in PIECE_DDL.split(", ")]


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE vocabulary in ``tokenizers`` JSON form.

    Its ids equal that library's, at several times the speed.
    """
    # Bytes that print stand for themselves; the others are moved past 255.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain}
    byte_of |= {chr(256 + at): byte for at, byte in enumerate(moved)}
    parts = json.loads(definition)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {
        bytes(byte_of[char] for char in token): number
        for token, number in parts["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; a special token's name gives its id."""
    encoding = byte_level_encoding(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:
            # White space of about a million characters on end is too much for
            # the fast encoder.
            slow = Tokenizer.from_str(definition)
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def pack(
    pieces: Iterable[tuple], window: int, open_windows: int, last: bool
) -> Iterator[tuple[int, list[tuple], bool]]:
    """Best-fit packing of ``(doc_id, start, length, ...)`` pieces.

    Yields ``number, pieces, open`` per window; only windows that were never
    closed are open, and none is if this is the ``last`` packing.
    """
    free: list[tuple[int, int]] = []
    held: dict[int, list[tuple]] = {}
    number = 0
    for piece in pieces:
        length = piece[2]
        if length == window:
            yield number, [piece], False
            number += 1
            continue
        at = bisect_left(free, (length, -1))
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            if len(free) == open_windows:
                _, fullest = free.pop(0)
                yield fullest, held.pop(fullest), False
            room, chosen = window, number
            held[chosen] = []
            number += 1
        held[chosen].append(piece)
        if room == length:
            yield chosen, held.pop(chosen), False
        else:
            insort(free, (room - length, chosen))
    for _, chosen in free:
        yield chosen, held[chosen], not last


def _rows(windows: Iterator[tuple[int, list[tuple], bool]], last: bool) -> Iterator[pd.DataFrame]:
    """Batches of output rows; window numbers become ids unique in the table."""
    base = TaskContext.get().partitionId() << 32
    rows = []
    for number, pieces, is_open in windows:
        offset = 0
        for piece in pieces:
            rows.append((*piece, (base + number) * 2 + last, offset, is_open))
            offset += piece[2]
        if len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=COLUMNS)
            rows = []
    yield pd.DataFrame(rows, columns=COLUMNS)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """One row per piece: its document, place, length and checksum, the
    document's token count, and its sequence with the offset there."""
    spark = docs.sparkSession
    shared_dir(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(doc_id, data):
        total = len(data) // 4
        view = memoryview(data)
        for start in range(0, total, window):
            part = view[4 * start : 4 * (start + window)]
            yield doc_id, start, len(part) // 4, zlib.crc32(part), total

    def pack_texts(batches):
        encode = token_ids(definition.value)
        separator = np.array([SEPARATOR], "<u4").tobytes()

        def pieces():
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                for doc_id, text in zip(ids, batch["text"].fillna("")):
                    yield from cut(doc_id, encode(text).tobytes() + separator)

        yield from _rows(pack(pieces(), window, open_windows, last=False), last=False)

    def pack_leftovers(batches):
        pieces = (
            row
            for batch in batches
            for row in batch.astype({"doc_id": "Int64"}).itertuples(index=False, name=None)
        )
        yield from _rows(pack(pieces, window, open_windows, last=True), last=True)

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    packed = texts.mapInPandas(pack_texts, PIECE_DDL).checkpoint()
    left = packed.where("open").select(*COLUMNS[:5])
    tasks = left.count() // LEFTOVERS + 1
    again = (
        left.repartition(tasks, "doc_id", "start")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInPandas(pack_leftovers, PIECE_DDL)
    )
    return packed.where("NOT open").union(again).drop("open")
