"""Token ids as flat binary files with 64-bit document offsets, for memory-mapped training."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.text import materialize, whole_text
from rillflow.session import ship_package, work_dir

#: Stored in place of a missing doc_id.
NO_ID = np.iinfo(np.int64).min
#: White space that parts two characters always ends a piece: a newline is a piece of its own,
#: a space begins the next one. So what lies between can be encoded apart.
NEWLINE, SPACE = re.compile(r"\n(?=\S)(?<=\S\n)"), re.compile(r" (?=\S)")
#: A space that parts nothing; without one, every space begins a piece.
IDLE_SPACE = re.compile(r" (?!\S)")
#: Parts words that go through Arrow together.
PART = "\0"
#: Characters of text that are encoded together, unless a single text is longer.
TOGETHER = 2_000_000


class PieceEncoder:
    """Encode texts word by word, remembering words: the recent ones and as many older ones.

    Byte-level BPE never merges across the start of a word, so a text's ids are
    those of its words in a row, and most words recur. Texts that hold one of the
    tokenizer's added tokens are encoded whole: such a token is found before words
    are, and may lie across them. The ids come as bytes. ``remember`` bounds the
    words held.
    """

    def __init__(self, tokenizer: str, remember: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(tokenizer)
        size = self.model.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # Byte-level vocabularies write a space as this letter.
        self.begins_word = np.array([(self.model.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.remember = remember
        self.unparted = [PART, *(token.content for token in self.model.get_added_tokens_decoder().values())]
        self.newline = self._ids(["\n"])[0]
        self.first: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn_first(self, words: set[str]) -> None:
        """Encode words as they are at the start of a line."""
        new = list(words.difference(self.first))
        self.first.update(zip(new, self._ids(new), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Encode words as they are after a space, or after the newline that they begin with."""
        known, older, new, ends, firsts = self.recent, self.older, set(), [], []
        for word in words:
            if (ids := older.get(word)) is not None:
                known[word] = ids
                continue
            if word[0] == "\n":
                firsts.append(word)
                continue
            stem = word.rstrip(punctuation)
            if stem != word and stem[-1:].isalnum():  # punctuation after a letter or digit is a piece of its own
                ends.append((word, stem))
                if stem in known:
                    continue
                if (ids := older.get(stem)) is not None:
                    known[stem] = ids
                    continue
                word = stem
            new.add(word)
        if new:
            # All at once, and cut where a token begins a word.
            joined = " " + " ".join(new)
            ids = np.array(self.model.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
            starts = np.flatnonzero(self.begins_word[ids])
            if len(starts) == len(new) and starts[0] == 0:
                data = ids.astype(self.dtype).tobytes()
                cuts = [*(starts * self.dtype.itemsize).tolist(), len(data)]
                known.update((w, data[a:b]) for w, a, b in zip(new, cuts, cuts[1:], strict=False))
            else:  # some word has spaces of its own
                new = list(new)
                known.update(zip(new, self._ids([" " + w for w in new]), strict=True))
        self._learn_first({word[len(stem):] for word, stem in ends}.union(word[1:] for word in firsts))
        for word, stem in ends:
            known[word] = known[stem] + self.first[word[len(stem):]]
        for word in firsts:
            known[word] = self.newline + self.first[word[1:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words that are new in any of them are encoded in one call."""
        if len(self.recent) > self.remember:
            self.older, self.recent = self.recent, {}
        if len(self.first) > self.remember // 4:
            self.first = {}
        whole = [any(mark in text for mark in self.unparted) for text in texts]
        parted = ["\n" if alone else _parted(text) for text, alone in zip(texts, whole, strict=True)]
        words = pc.split_pattern(pa.array(parted, pa.string()), PART)
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.recent.get, distinct))
        if missing := [i for i, known in enumerate(ids) if known is None]:
            self._learn([distinct[i] for i in missing])
            for i in missing:
                ids[i] = self.recent[distinct[i]]
        found = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, starts, data = found.buffers()
        ends = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        skip = len(self.newline)
        return [self._ids([text])[0] if alone else data[a + skip:b].to_pybytes()
                for text, alone, a, b in zip(texts, whole, ends, ends[1:], strict=False)]


def _parted(text: str) -> str:
    """Put ``PART`` between words. The first of a line has a newline before it, the text's first one too."""
    text = "\n" + NEWLINE.sub(PART + "\n", text)
    return SPACE.sub(PART, text) if IDLE_SPACE.search(text) else text.replace(" ", PART)


def _together(texts: Iterator[str]) -> Iterator[list[str]]:
    """Group texts in their order, to about ``TOGETHER`` characters."""
    group, length = [], 0
    for text in texts:
        group.append(text)
        length += len(text)
        if length >= TOGETHER:
            yield group
            group, length = [], 0
    if group:
        yield group


_ENCODERS: dict[str, PieceEncoder] = {}


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder: local, or one that pyarrow reads (hdfs, s3, gs)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = PieceEncoder(tokenizer)
        encoder = _ENCODERS[tokenizer]
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = _store(folder)
        task = TaskContext.get()
        shard = task.partitionId()
        part = f"{root}/{shard:06d}"
        own = f"{part}.{task.taskAttemptId()}"
        offsets, ids, at = [0], [], 0
        # Each attempt writes files of its own and gives them their names when they are whole.
        with store.open_output_stream(f"{own}.bin") as out:
            for batch in batches:
                for texts in _together(x.as_py() for x in batch.column("text")):
                    for tokens in encoder.encode(texts):
                        out.write(tokens + end)
                        at += len(tokens) // encoder.dtype.itemsize + 1
                        offsets.append(at)
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        for end_name, data in (("off", np.array(offsets, "<u8")), ("doc", np.concatenate([*ids, np.empty(0, np.int64)]).astype("<i8"))):
            with store.open_output_stream(f"{own}.{end_name}") as out:
                out.write(data.tobytes())
        for end_name in ("bin", "off", "doc"):
            store.move(f"{own}.{end_name}", f"{part}.{end_name}")
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "docs": len(offsets) - 1, "tokens": at, "width": encoder.dtype.itemsize}],
            pa.schema([("shard", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0,
                      shards: int | None = None) -> tuple[DataFrame, str]:
    """Encode whole texts and write their ids to flat files, in ascending order of doc_id.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each text is followed by ``end_id``; a null text counts as empty. Documents
    without doc_id come first; those that share one lie in the order of a hash of
    their texts. Other columns are ignored.

    A shard N is three little-endian files below ``folder`` (default: a new one in
    the session's shared folder): ``N.bin`` with the ids (16-bit if the vocabulary
    allows, else 32-bit), ``N.off`` with the 64-bit offset of each document and of
    the end, ``N.doc`` with the 64-bit doc_ids (-2**63 stands for none). Returns the manifest and the
    folder. The manifest has a row for each shard: shard, docs, tokens, width (in
    bytes) and base, the number of ids in all shards before it. An empty table has
    no ids and reads back as no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or work_dir(spark, "tokens")
    store, root = _store(folder)
    store.create_dir(root)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", whole_text().alias("text"), F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(shards, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = rows.drop("tie").mapInArrow(_writer(folder, tokenizer, end_id),
                                          "shard int, docs long, tokens long, width int")
    manifest = materialize(written, "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))), folder


class TokenShard:
    """One shard's documents; the ids are memory-mapped where the folder is local."""

    def __init__(self, folder: str, shard: int, width: int):
        store, root = _store(folder)
        part, dtype = f"{root}/{shard:06d}", f"<u{width}"

        def load(name: str, kind: str) -> np.ndarray:
            with store.open_input_file(f"{part}.{name}") as f:
                return np.frombuffer(f.read(), kind)

        self.offsets, self.doc_ids = load("off", "<u8").astype(np.int64), load("doc", "<i8")
        if isinstance(store, fs.LocalFileSystem) and self.offsets[-1]:
            self.ids = np.memmap(f"{part}.bin", dtype, "r")
        else:
            self.ids = load("bin", dtype)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i]:self.offsets[i + 1]]


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(folder, row["shard"], row["width"])
                sums = [zlib.crc32(shard[i].astype("<u4").tobytes()) for i in range(len(shard))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID),
                    pa.array(row["base"] + shard.offsets[:-1]), pa.array(np.diff(shard.offsets)),
                    pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def token_digest(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files back: each document's doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it. The checksum covers the ids
    as little-endian unsigned 32-bit integers.
    """
    ship_package(manifest.sparkSession)
    shards = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(shards, "shard").mapInArrow(
        _reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
