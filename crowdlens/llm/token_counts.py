"""Count each document's tokens under a unigram tokenizer, sharing the work of common prefixes.

The best way to cut a word into pieces is found letter by letter: the best score of a prefix follows
from those of the shorter prefixes. Distinct words are inserted into a trie, so a prefix that many
words share is scored once, at its node, and the node where a word ends keeps the number of tokens
of the best cut. The trie is walked in the order of its sorted words, and only the branch in hand is
held in memory. A task keeps the counts of the words it has met, and adds them up for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crowdlens.llm import tokenizers
from crowdlens.llm.words import texts, words

#: Log-probability of one byte of a letter that no piece has.
_BYTE = -25.0
#: Distinct words whose counts a task keeps before it starts afresh.
_KEPT = 2_000_000
_SLICE = 1 << 21


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document ``doc_id``, ``n_words`` and ``n_tokens``, the tokens of its words' best cuts.

    ``tokenizer`` is the path of a SentencePiece file. Words are cut at white space and each starts
    with the mark for a space. A letter that no piece has counts as many tokens as it has bytes. Null
    and empty texts have zero words and tokens; repeated rows are counted as they come.
    """
    return docs.select("doc_id", "text").mapInArrow(_counted(tokenizer), "doc_id long, n_words long, n_tokens long")


def terminal_counts(ordered: list[str], scores: dict[str, float]) -> list[int]:
    """Tokens of the best cut of each word; the words are distinct and in ascending order."""
    longest = max(map(len, scores))
    best, count, before, out = [0.0], [0], "", []
    for word in ordered:
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, tokens = best[end - 1] + size * _BYTE, count[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, tokens = best[start] + score, count[start] + 1
            best.append(top)
            count.append(tokens)
        out.append(count[len(word)])
        before = word
    return out


def _counted(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = tokenizers.unigram_scores(path)
        known, tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            n_words, n_tokens = [], []
            for some in texts(batch["text"], _SLICE):
                found = words(some)
                distinct, first, of = np.unique(found.hashes, return_index=True, return_inverse=True)
                new = ~np.isin(distinct, known, assume_unique=True)
                data = some.data.tobytes()
                at = first[new]
                spelled = ["▁" + data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
                order = sorted(range(len(spelled)), key=spelled.__getitem__)
                fresh = np.zeros(len(spelled), np.int64)
                fresh[order] = terminal_counts([spelled[k] for k in order], scores)
                if len(known) + len(fresh) > _KEPT:
                    keep = np.isin(known, distinct, assume_unique=True)
                    known, tokens = known[keep], tokens[keep]
                known, tokens = np.concatenate([known, distinct[new]]), np.concatenate([tokens, fresh])
                order = np.argsort(known, kind="stable")
                known, tokens = known[order], tokens[order]
                total = np.concatenate([[0], np.cumsum(tokens[np.searchsorted(known, distinct)][of])])
                n_words.append(np.diff(found.first))
                n_tokens.append(np.diff(total[found.first]))
            join = lambda x: pa.array(np.concatenate(x) if x else [], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), join(n_words), join(n_tokens)], ["doc_id", "n_words", "n_tokens"]
            )

    return counted


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), f"{tokenizers.default_folder()}/piece_bpe_32k.model")
