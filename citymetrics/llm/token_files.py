"""Store a corpus as a single stream of token ids, in files that support random access.

A folder contains ``.dac`` files and a Parquet ``manifest`` with each file's ``start`` offset in the
stream. Each task attempt writes uniquely named files, and readers only use files listed in the
manifest. Spark commits the manifest last, so a lost executor leaves at worst orphaned files.

The file format uses little-endian 64-bit words: a magic number, the document count, and three words
per document (its id, a flag set to 1 if the id is null, and its end token offset in the file). The
token ids follow as directly addressable codes. Executors access the folder through ``pyarrow.fs``.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citymetrics.llm import addressable_codes
from citymetrics.llm.batches import (
    BoundedCache,
    iter_array_slices,
    cache_per_worker,
    valid_utf8,
)
from citymetrics.llm.joins import store
from citymetrics.llm.words import BATCH_BYTES, WordEncoder, split_binary
from citymetrics.sources.folders import Folder

_MAGIC = b"TOKDAC01"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_IDS_PER_READ = 1 << 16
_LOOKUP_BLOCK = 1 << 20


def _splits_at_word_boundaries(tokenizer_config: dict) -> bool:
    """Return whether encoding word by word matches encoding the full text, as `words` requires."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(token["special"] for token in tokenizer_config.get("added_tokens", []))
    )


def _make_text_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    # Spark allocates one core per task, so disable the tokenizer's own thread pool.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> np.ndarray:
        encoded_batches = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(batch[0].ids for batch in encoded_batches), "<u4"
        )

    if not by_word:
        return lambda texts: pa.array(
            [encode([text.as_py().decode()]).tobytes() for text in texts]
        )
    return WordEncoder(
        encode,
        {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()},
    )


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), str(
            Path(folder.removeprefix("file:"), name)
        )
    return fs.FileSystem.from_uri(f"{folder}/{name}")


class TokenFile:
    """A single file of the token stream. Local files are memory-mapped."""

    def __init__(self, folder: str, name: str):
        filesystem, path = _resolve_path(folder, name)
        with filesystem.open_input_file(path) as source:
            content = source.read_buffer()
        if content[:8].to_pybytes() != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        num_docs = int.from_bytes(content[8:16], "little")
        doc_table = np.frombuffer(content, "<i8", 3 * num_docs, 16).reshape(num_docs, 3)
        self.doc_ids = pa.array(doc_table[:, 0], mask=doc_table[:, 1] == 1)
        self.bounds = np.concatenate([[0], doc_table[:, 2]])
        self.ids = addressable_codes.AddressableCodes(content[16 + doc_table.nbytes :])

    @staticmethod
    def write(
        folder: str,
        name: str,
        end_offsets: list[tuple[int | None, int]],
        ids: bytearray,
    ) -> None:
        doc_table = np.array(
            [(doc_id or 0, doc_id is None, end) for doc_id, end in end_offsets], "<i8"
        )
        filesystem, path = _resolve_path(folder, name)
        with filesystem.open_output_stream(path) as target:
            target.write(
                _MAGIC + len(doc_table).to_bytes(8, "little") + doc_table.tobytes()
            )
            target.write(addressable_codes.encode(np.frombuffer(ids, "<u4")))


def _pack_documents(
    documents: Iterable[tuple[int | None, bytes]], ids_per_file: int
) -> Iterator[tuple[list, bytearray]]:
    end_offsets, ids = [], bytearray()
    for doc_id, token_ids in documents:
        ids += token_ids
        end_offsets.append((doc_id, len(ids) // 4))
        if len(ids) // 4 >= ids_per_file:
            yield end_offsets, ids
            end_offsets, ids = [], bytearray()
    if end_offsets:
        yield end_offsets, ids


def _write_share(
    folder: str,
    get_encoder: Callable,
    eos_token_id: int,
    ids_per_file: int,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[int | None, bytes]]:
        eos_bytes = eos_token_id.to_bytes(4, "little")
        for batch in batches:
            encoded = map(
                get_encoder(),
                iter_array_slices(batch["text"], BATCH_BYTES, BATCH_BYTES),
            )
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), chain.from_iterable(encoded)
            ):
                yield doc_id, ids.as_py() + eos_bytes

    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, (end_offsets, ids) in enumerate(
        _pack_documents(encode_documents(), ids_per_file)
    ):
        name = f"tokens-{partition_id:08d}-{file_index:06d}-{attempt_id}.dac"
        TokenFile.write(folder, name, end_offsets, ids)
        yield pa.record_batch({"file": [name], "n_tokens": [len(ids) // 4]})


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    ids_per_file: int = 1 << 24,
) -> None:
    """Tokenize each full ``text``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_path`` points to a JSON config for the ``tokenizers`` library. Special token strings
    in the input are encoded as ordinary text. A new file is started once the current one holds at
    least ``ids_per_file`` tokens. Documents are never split across files, regardless of length.

    Null or empty text produces only the EOS token. Every row is written: null document ids sort
    first, and rows with the same id are ordered by a hash of their text. Other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already
    contains a manifest.
    """
    spark = docs_df.sparkSession
    target = Folder(spark, folder)
    if Folder(spark, target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.create()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        spark,
        _make_text_encoder,
        tokenizer_json,
        _splits_at_word_boundaries(json.loads(tokenizer_json)),
    )

    # The source partition id is a tiebreaker that lets range partitioning split identical rows.
    sort_keys = ["doc_id", xxhash64("text")]
    files_df = (
        docs_df.select(col("doc_id").cast("long"), valid_utf8("text").alias("text"))
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_share, target.uri(), get_encoder, eos_token_id, ids_per_file
            ),
            "file string, n_tokens long",
        )
    )
    # File names sort in stream order. The unpartitioned window only processes one row per file.
    start_offset_col = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df = store(files_df, "token-files").rows.select(
        "file", start_offset_col.alias("start"), "n_tokens"
    )
    manifest_df.write.parquet(target / "manifest")


def _read_manifest(source: Folder, spark: SparkSession) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(source / "manifest")


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(folder, entry["file"])
        batch_starts = np.flatnonzero(
            np.diff(token_file.bounds[:-1] // _IDS_PER_READ, prepend=-1)
        ).tolist()
        for start, stop in zip(
            batch_starts, [*batch_starts[1:], len(token_file.doc_ids)]
        ):
            bounds = token_file.bounds[start : stop + 1]
            ids = split_binary(
                token_file.ids.read(bounds[0], bounds[-1]), bounds - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids[start:stop],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": ids.cast(pa.binary()),
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, files_per_task: int = 4
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values, including the EOS token.
    """
    source = Folder(spark, folder)
    manifest_df = _read_manifest(source, spark)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest_df.count() // files_per_task
    )
    return manifest_df.repartition(num_partitions).mapInArrow(
        partial(_read_partition, source.uri()),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _lookup_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_cache = BoundedCache(partial(TokenFile, folder), capacity=1)
    for batch in batches:
        for name in batch["file"].unique():
            file_batch = batch.filter(pc.equal(batch["file"], name))
            ids = file_cache[name.as_py()].ids.take(file_batch["offset"].to_numpy())
            yield pa.record_batch(
                {"position": file_batch["position"], "token_id": ids.astype("i8")}
            )


def read_tokens_at(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each stream ``position`` without decoding adjacent tokens.

    Null and out-of-range positions are dropped. Duplicate positions produce duplicate rows.
    """
    source = Folder(positions_df.sparkSession, folder)
    blocks_expr = f"sequence(start div {_LOOKUP_BLOCK}, (start + n_tokens - 1) div {_LOOKUP_BLOCK})"
    file_blocks_df = _read_manifest(source, positions_df.sparkSession).withColumn(
        "block", explode(expr(blocks_expr))
    )
    return (
        positions_df.selectExpr(
            "cast(position AS long)", f"position div {_LOOKUP_BLOCK} AS block"
        )
        .join(file_blocks_df, "block")
        .selectExpr("position", "file", "position - start AS offset", "n_tokens")
        .filter("offset BETWEEN 0 AND n_tokens - 1")
        .hint("rebalance", "file")
        .sortWithinPartitions("file")
        .mapInArrow(
            partial(_lookup_tokens, source.uri()), "position long, token_id long"
        )
    )
