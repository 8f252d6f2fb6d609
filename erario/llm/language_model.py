"""Score texts with a bigram model by deleted interpolation.

The probability of a word is a mixture of maximum-likelihood estimates: from
the word before it, from the word alone, and an even chance for every known word
and one unknown. How far the bigram is trusted depends on how often its context
occurs; contexts fall into buckets by powers of two. The weights are learned by
expectation-maximisation on a tenth of the training texts, which is held out of
the counts for this, and then used with the counts of all training texts.

Every text is surrounded by ends, and one end is scored as its last token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.corpus_counts import for_each_block, known_counts, shared_counts, text_blocks, unpacked
from erario.llm.text_arrays import blocks, mix

#: Parts of the corpus: counted, held out to learn the weights, only scored.
COUNTED, HELD_OUT, SCORED = 0, 1, 2
_END, _PAIR = np.uint64(0x5851F42D4C957F2E), np.uint64(0x14057B7EF767814F)
_BUCKETS, _STEPS = 64, 4


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts as even hashes, an end after each text, and where texts begin."""
    column = pc.ascii_lower(pc.fill_null(texts["text"], "").combine_chunks())
    words, sizes = [], []
    for block in blocks(column):
        ends = np.insert(block.words & ~np.uint64(1), block.bounds[1:], _END)
        words.append(ends)
        sizes.append(np.diff(block.bounds) + 1)
    return np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """For each token, the odd hash of it and the one before; texts begin after an end."""
    return mix(np.append(_END, tokens[:-1]) * _PAIR + tokens) | np.uint64(1)


def _ngrams(texts: pa.Table, label: str | None) -> np.ndarray:
    tokens, _ = _tokens(texts)
    return np.concatenate([tokens, _pairs(tokens)])


def _block_counts(block: pa.Table, told: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts, where they begin, and for each token the counts of it and of its pair by part."""
    texts = unpacked(block["texts"][0])
    tokens, bounds = _tokens(texts)
    found, place, own = np.unique(np.concatenate([tokens, _pairs(tokens)]), return_inverse=True, return_counts=True)
    counts = known_counts(found, own, block["part"][0].as_py(), told, parts=2)[:, place]
    return texts, bounds, counts[:, : len(tokens)], counts[:, len(tokens) :]


def _estimates(words: np.ndarray, pairs: np.ndarray, bounds: np.ndarray, texts: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its context's bucket, and the estimates from the pair and the word."""
    context = np.append(texts, words[:-1])
    context[bounds[:-1]] = texts
    bucket = np.ceil(np.log2(context + 1.0)).astype(np.int64)
    return bucket, pairs / np.maximum(context, 1), words / max(total, 1)


def _mixed(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, even: float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities by word and by pair; ``weights[0]`` is the word's, the others those of the buckets."""
    low = weights[0] * word + (1 - weights[0]) * even
    trust = np.where(bucket > 0, weights[bucket], 0)
    return low, trust * pair + (1 - trust) * low


def learned_weights(cells: np.ndarray, even: float, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over ``cells``: bucket, pair estimate, word estimate, number of tokens."""
    bucket, pair, word, n = cells[:, 0].astype(np.int64), *cells[:, 1:].T
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(rounds):
        low, high = _mixed(bucket, pair, word, even, weights)
        by_pair = np.where(bucket > 0, weights[bucket], 0) * pair / high
        by_word = (1 - by_pair) * weights[0] * word / low
        # Half a token for each side, so that no weight becomes 0 or 1.
        weights = (np.bincount(bucket, n * by_pair, _BUCKETS) + 0.5) / (np.bincount(bucket, n, _BUCKETS) + 1)
        weights[0] = ((n * by_word).sum() + 0.5) / ((n * (1 - by_pair)).sum() + 1)
    return weights


def scored_texts(documents: DataFrame) -> DataFrame:
    """Score every text of ``documents`` (``id`` long, ``text``, ``trains`` boolean: whether the model learns from it).

    Words are runs of anything but ASCII white space; only A to Z are
    lower-cased. Null texts are empty and have one token, the end. Returns a row
    for each row: ``id, n_tokens, n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (a unigram model with 0.1 added to each
    count) and ``score``, both log10 probabilities. Without training texts all
    tokens are unknown. Copies of a text are all counted or all held out.
    """
    held_out = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(10)) == 0
    part = F.when(~F.coalesce("trains", F.lit(False)), SCORED).when(held_out, HELD_OUT).otherwise(COUNTED)
    packed = text_blocks(documents.select(F.col("id").cast("long"), "text", F.lit("").alias("label"), part.alias("part")))
    told = shared_counts(packed, _ngrams, parts=2)
    totals = told.where("block is null").select(*(F.sum(F.col("totals")[k]) for k in range(3))).first()
    known, *tokens = (n or 0 for n in totals)
    # Every text begins after an end, so the first word's context occurs once a text.
    rows = packed.agg(*(F.sum(F.when(F.col("part") == p, F.col("rows"))) for p in (COUNTED, HELD_OUT))).first()
    texts, total, even = [n or 0 for n in rows], sum(tokens), 1 / (known + 1)

    def cells(block: pa.Table, told: pa.Table) -> pa.Table:
        _, bounds, words, pairs = _block_counts(block, told)
        bucket, *estimates = _estimates(words[COUNTED], pairs[COUNTED], bounds, texts[COUNTED], tokens[COUNTED])
        with np.errstate(divide="ignore"):
            steps = [np.where(e > 0, np.round(-_STEPS * np.log2(e)), -1).astype(np.int64) for e in estimates]
        rows, n = np.unique(np.stack([bucket, *steps]), axis=1, return_counts=True)
        return pa.table(dict(zip(("bucket", "pair", "word", "n"), [*rows, n])))

    tuning = for_each_block(packed.where(F.col("part") == HELD_OUT), told, cells, "bucket long, pair long, word long, n long")
    # As many rows as there are steps of estimates and buckets, however large the corpus.
    grid = np.array(tuning.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect(), np.float64).reshape(-1, 4)
    grid[:, 1:3] = np.where(grid[:, 1:3] < 0, 0, 2.0 ** (-grid[:, 1:3] / _STEPS))
    weights = learned_weights(grid, even)

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        rows, bounds, words, pairs = _block_counts(block, told)
        words, pairs = words.sum(0), pairs.sum(0)
        base = np.log10((words + 0.1) / (total + 0.1 * (known + 1)))
        _, mixture = _mixed(*_estimates(words, pairs, bounds, sum(texts), total), even, weights)
        by_text = [np.add.reduceat(x, bounds[:-1]) for x in ((words > 0).astype(np.int64), base, np.log10(mixture))]
        return pa.table({"id": rows["id"], "n_tokens": np.diff(bounds), "n_known": by_text[0], "base_score": by_text[1], "score": by_text[2]})

    scored = for_each_block(packed, told, score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
