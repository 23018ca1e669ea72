"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and its suffix automaton. A text is greedily parsed into the longest phrases
that occur in the reference. The phrase count times the bits needed to encode a reference position estimates the
cross entropy, and the language with the lowest estimate is predicted. Texts are compared as the UTF-8 bytes of
their lower-cased words, so any script is supported.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from tellerstar.llm.arrays import flatten_to_bytes, iter_text_chunks
from tellerstar.llm.corpus import repartition_if_small, select_texts
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise

UNDETERMINED = "und"
SAMPLE_TEXTS = 500
REFERENCE_BYTES = 64 << 10
PASSAGE_CHARACTERS = 200
# Enough for about a thousand languages at the default reference size.
MAX_MODEL_EDGES = 2**27
LANE_BYTES = 512
CHUNK_BYTES = 4 << 20

_END_OF_TEXT = b"\n"


def train_language_automata(
    labelled: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    reference_bytes: int = REFERENCE_BYTES,
) -> DataFrame:
    """Build a suffix automaton per language and return its edges as one ``(lang, size, sources, labels, targets)`` row.

    ``labelled`` has ``lang`` and ``text``; rows with a null language or no letters are dropped. Training size is
    bounded: for each language, up to about ``sample_texts`` distinct texts are sampled by hash and split into
    passages. Passages are then added to the reference in hash order until it reaches ``reference_bytes``.
    """
    valid_texts = labelled.select("lang", "text").filter(
        isnotnull("lang") & _has_letter()
    )
    hashed = valid_texts.withColumn("draw", xxhash64("text"))
    strides = hashed.groupBy("lang").agg(
        ceil(approx_count_distinct("draw") / sample_texts).alias("stride")
    )
    sample = lookup_join(hashed, materialise(strides), "lang").filter(
        pmod("draw", "stride") == 0
    )

    passage_array = regexp_extract_all(
        _words(), lit(rf".{{1,{PASSAGE_CHARACTERS}}}\S{{0,30}}"), 0
    )
    passages = sample.select("lang", explode(passage_array).alias("passage")).distinct()
    cumulative_bytes = F.sum(octet_length("passage")).over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    )
    reference_passages = passages.withColumn("filled", cumulative_bytes).filter(
        col("filled") - octet_length("passage") < reference_bytes
    )

    def build_language_automaton(group: pa.Table) -> pa.Table:
        reference = " ".join(
            map(str.strip, group.sort_by("filled")["passage"].to_pylist())
        ).encode()
        sources, labels, targets = (
            pa.array([values], pa.list_(pa.int32()))
            for values in build_suffix_automaton(reference)
        )
        columns = {
            "size": [len(reference)],
            "sources": sources,
            "labels": labels,
            "targets": targets,
        }
        return pa.table({"lang": group["lang"][:1], **columns})

    schema = "lang string, size long, sources array<int>, labels array<int>, targets array<int>"
    return materialise(
        reference_passages.groupBy("lang").applyInArrow(
            build_language_automaton, schema
        )
    )


def identify_languages(documents: DataFrame, automata: DataFrame) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full ``text``.

    ``score`` is the relative entropy reduction of the best language over the second best, or 1 if the model has
    only one language. Ties resolve to the language that sorts first, with score 0. A text that is null or has no
    letters is labelled ``und`` with score 0, as is every text if the model is empty. Null and duplicate ids pass
    through, and other columns are ignored.
    """
    if (automata.agg(F.sum(F.size("labels"))).first()[0] or 0) > MAX_MODEL_EDGES:
        raise ValueError(
            "the automata are too large to send to every executor; learn from shorter references"
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        automata.toArrow().sort_by("lang").combine_chunks()
    )

    def predict_partition(batches):
        languages = np.array(
            [*broadcast_model.value["lang"].to_pylist(), UNDETERMINED], object
        )
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            language_indices, scores = _predict_languages(
                chunk["text"], broadcast_model.value
            )
            predictions = pa.array(languages[language_indices], pa.string())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )

    normalised_texts = repartition_if_small(select_texts(documents)).withColumn(
        "text", when(_has_letter(), _words()).otherwise("")
    )
    return normalised_texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the automaton's edge sources, labels and targets. From state 0 it accepts exactly the substrings."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte], state = suffix_links[last], suffix_links[state]
    edge_list = [
        (source, *edge)
        for source, transitions in enumerate(edges)
        for edge in transitions.items()
    ]
    return np.array(edge_list, np.int32).reshape(-1, 3).T


class CrossParser:
    """Vectorised phrase counter for a batch of texts.

    The texts are concatenated and split into equal-length lanes, which run through an automaton in lockstep.
    Each lane starts from a speculative state, then is rerun from the previous lane's final state until it converges
    with its earlier path. Convergence takes a few phrases, and the result is identical to a sequential parse.
    """

    def __init__(self, texts: pa.Array, lane_bytes: int = LANE_BYTES):
        data, self._bounds = flatten_to_bytes(texts, _END_OF_TEXT)
        padded = np.pad(
            data, (0, -len(data) % lane_bytes), constant_values=ord(_END_OF_TEXT)
        )
        self._lanes = np.ascontiguousarray(padded.reshape(-1, lane_bytes).T)

    def phrases(
        self, sources: np.ndarray, labels: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Count the longest-match phrases in each text. A byte missing from the reference counts as one phrase."""
        byte_to_column, transitions = _build_transition_table(sources, labels, targets)
        state_history = np.empty(self._lanes.shape, np.int32)
        start_states = state = np.zeros(state_history.shape[1], np.int32)
        for row, step_states in zip(self._lanes, state_history):
            state = transitions.take(
                (state >> 1) + byte_to_column.take(row), out=step_states, mode="clip"
            )

        while (
            stale_lanes := np.flatnonzero(start_states[1:] != state_history[-1, :-1])
            + 1
        ).size:
            start_states[stale_lanes] = state = state_history[-1, stale_lanes - 1]
            for row, step_states in zip(self._lanes, state_history):
                state = transitions[(state >> 1) + byte_to_column[row[stale_lanes]]]
                has_changed = state != step_states[stale_lanes]
                stale_lanes = stale_lanes[has_changed]
                state = state[has_changed]
                step_states[stale_lanes] = state
                if not stale_lanes.size:
                    break
        starts_phrase = (state_history.astype(np.uint8) & 1).T.ravel()
        return np.add.reduceat(starts_phrase, self._bounds[:-1], dtype=np.int32)


def _build_transition_table(
    sources: np.ndarray, labels: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte-to-column mapping and the flattened state-by-column transition table.

    Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase.
    """
    alphabet = np.flatnonzero(np.bincount(labels))
    width = len(alphabet) + 2
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[alphabet], byte_to_column[ord(_END_OF_TEXT)] = np.arange(2, width), 1

    # If the match cannot be extended, the byte starts a new phrase from state 0.
    restart_row = np.ones(width, np.int32)
    is_root_edge = sources == 0
    restart_row[1], restart_row[byte_to_column[labels[is_root_edge]]] = (
        0,
        2 * width * targets[is_root_edge] + 1,
    )
    transitions = np.tile(restart_row, targets.max(initial=0) + 1)
    transitions[sources * width + byte_to_column[labels]] = (
        2 * width * targets + is_root_edge
    )
    return byte_to_column, transitions


def _predict_languages(
    texts: pa.Array, automata: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index (-1 if undetermined) and score."""
    if not len(automata):
        return np.full(len(texts), -1), np.zeros(len(texts))
    parser, bit_costs = CrossParser(texts), []
    for size, *edge_arrays in zip(
        *(automata[name] for name in ("size", "sources", "labels", "targets"))
    ):
        # A phrase is encoded as a reference position or one of 256 literal bytes.
        bit_costs.append(
            parser.phrases(*(array.values.to_numpy() for array in edge_arrays))
            * math.log2(size.as_py() + 256)
        )
    best, second_best = np.sort([*bit_costs, np.full(len(texts), np.inf)], axis=0)[:2]
    has_words = pc.binary_length(texts).to_numpy() > 0
    return np.where(has_words, np.argmin(bit_costs, axis=0), -1), has_words * (
        1 - best / np.maximum(second_best, 1)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _words() -> Column:
    """Lower-case ``text`` and replace each run of characters other than letters and combining marks with a space."""
    return regexp_replace(lower("text"), r"[^\p{L}\p{M}]+", " ")
