"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node has one of three states: frame (structural container), content or boilerplate. Node
features define the unary potentials, and a pairwise potential links each node to its parent, so a
short line inside an article is kept while a long one in a sidebar is dropped. One upward and one
downward pass of sum-product message passing give exact marginals, and text with a content
probability above 0.5 is kept. Pages are independent, so extraction needs no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from caserelay.llm import dom
from caserelay.llm.arrays import as_strings, as_struct
from caserelay.llm.corpus import read_corpus, make_text_udf, uniform, with_fields
from caserelay.llm.dom import DomForest
from caserelay.llm.layouts import generate_synthetic_page

FRAME, CONTENT, BOILERPLATE = range(3)

# Per-state log-potentials, used both as initial weights and as the regularisation target.
PRIOR_WEIGHTS = {
    "element": (0, 0, -1),
    "marked_content": (0, 2, 0),
    "marked_boilerplate": (0, 0, 5),
    "around_core": (6, 0, 0),
    "text": (-10, -3.5, 0),
    "in_marked_content": (0, 5, 0),
    "beside_marked_content": (0, -6, 0),
    "in_marked_boilerplate": (0, -12, 0),
    "in_core": (0, 4.5, 0),
    "in_link_list": (0, -8, 0),
    "link_share": (0, -2, 0),
    "length": (0, 1, 0),
    "ends_sentence": (0, 0.5, 0),
    "headline": (0, 5.5, 0),
    "notice": (0, -5, 0),
    "in_named_phrase": (0, 0, 0),
    "in_named_part": (0, 0, 0),
    "in_section_header": (0, 0, 0),
    "in_anchored_prose": (0, 0, 0),
    "in_anchored_scraps": (0, -8, 0),
    "in_doubtful_section": (0, -4, 0),
}
# Prior edge log-potentials: rows are parent states and columns are child states.
PRIOR_EDGES = ((0, -1, 0), (-10, 0.5, -0.5), (-10, -10, 0))

_NOTICE = re.compile(
    r"©|\b(?:all rights reserved|uses? cookies|privacy policy|advertisement|sponsored|subscribe|"
    r"sign (?:in|up)|log in|share this|leave a (?:comment|reply))\b"
)
_NOTICE_CHARS = 200
_CORE_SHARE = 0.6
_TITLED_SHARE = 0.1
_LINK_LIST_SHARE = 0.7
_TRAINING_TASKS = 8
_STEPS = 40
_LEARNING_RATE = 0.4
_PULL_TO_PRIOR = 0.02
_IMPOSSIBLE_LOG_POTENTIAL = -1e4


@dataclass(frozen=True)
class ContentModel:
    """CRF log-potentials: one row per feature, followed by one row per parent state."""

    parameters: np.ndarray

    @classmethod
    def prior(cls) -> ContentModel:
        """Return an untrained model with the prior weights."""
        return cls(np.array([*PRIOR_WEIGHTS.values(), *PRIOR_EDGES], float))

    @classmethod
    def fit(cls, pages: DataFrame, max_pages: int = 800) -> ContentModel:
        """Train on at most ``max_pages`` pages, sampled by a hash of ``page_id``.

        Labels are the lines of ``main_text`` if that column exists. Otherwise they are derived
        from ``article`` or ``main`` elements, and the data is augmented by rendering the articles
        in synthetic layouts. Each task fits a subset of the pages, and the parameters are
        averaged. Returns the prior if no page is labelled.
        """
        markup_label_udf = make_text_udf(_label_by_markup, "string")
        label = col("main_text")
        fit_group = lambda group: _fit_pages(group)
        if "main_text" not in pages.columns:
            label = markup_label_udf("html")
            fit_group = _fit_articles
        fraction = max_pages / max(pages.count(), 1)
        sampled = (
            pages.filter(uniform("page_id") < fraction)
            .orderBy(uniform("page_id"))
            .limit(max_pages)
        )
        task = pmod(xxhash64("page_id"), _TRAINING_TASKS).alias("task")
        labelled = sampled.select(task, "html", label.alias("main_text")).dropna()
        results = labelled.groupBy("task").applyInArrow(
            fit_group, "pages long, parameters binary"
        )
        results = sorted(results.collect())
        if not results:
            return cls.prior()
        parameters = [np.frombuffer(row.parameters).reshape(-1, 3) for row in results]
        return cls(
            np.average(parameters, axis=0, weights=[row.pages for row in results])
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` extracted from the full ``html``, and its length as ``n_chars``.

        Character references are decoded, whitespace within a block is collapsed to one space, and
        blocks are joined by newlines in document order; ``<br>`` ends a block. Null or empty HTML
        yields empty text, and a text run with a content probability of exactly 0.5 is dropped.
        Existing ``text`` and ``n_chars`` columns are overwritten. All other columns and all rows,
        including duplicates, are preserved. Empty input yields an empty DataFrame.
        """
        main_text_udf = make_text_udf(
            self._main_texts, "text string, n_chars long", 1 << 20
        )
        return with_fields(pages, main_text_udf("html"))

    def _main_texts(self, pages: pa.Array) -> pa.StructArray:
        forest = DomForest(as_strings(pages))
        weights, edge_potentials = np.vsplit(self.parameters, [-3])
        marginals, _ = compute_marginals(
            forest, extract_features(forest) @ weights, edge_potentials
        )
        texts = forest.texts(marginals[:, CONTENT] > 0.5)
        return as_struct(text=texts, n_chars=[len(text) for text in texts])


def compute_marginals(
    forest: DomForest, node_potentials: np.ndarray, edge_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's state marginals and the expected edge count for each pair of states."""
    inside = node_potentials.copy()
    messages = np.zeros_like(node_potentials)
    for level in reversed(forest.levels):
        max_score = inside[level].max(axis=1, keepdims=True)
        messages[level] = max_score + np.log(
            np.exp(inside[level] - max_score) @ np.exp(edge_potentials).T
        )
        np.add.at(inside, forest.parent[level], messages[level])

    marginals = np.zeros_like(node_potentials)
    edge_counts = np.zeros_like(edge_potentials)
    root_scores = inside[forest.roots]
    marginals[forest.roots] = np.exp(
        root_scores - np.logaddexp.reduce(root_scores, axis=1, keepdims=True)
    )
    for level in forest.levels:
        conditional = np.exp(
            edge_potentials + inside[level, None, :] - messages[level, :, None]
        )
        joint = marginals[forest.parent[level], :, None] * conditional
        marginals[level] = joint.sum(axis=1)
        edge_counts += joint.sum(axis=0)
    return marginals, edge_counts


def extract_features(forest: DomForest) -> np.ndarray:
    """Build the feature matrix, with one row per node and one column per ``PRIOR_WEIGHTS`` key."""
    has_text = forest.chars > 0
    root = forest.roots[forest.page]
    headline = forest.within(forest.cues & dom.HEADLINE > 0)
    content, boilerplate = _get_markup_masks(forest)
    in_content, in_boilerplate = forest.within(content), forest.within(boilerplate)

    def sum_non_boilerplate(values: np.ndarray) -> np.ndarray:
        return forest.below(values * ~in_boilerplate)

    chars = sum_non_boilerplate(forest.chars)
    link_chars = sum_non_boilerplate(forest.link_chars)
    link_list = (sum_non_boilerplate(forest.links) > 1) & (
        link_chars > _LINK_LIST_SHARE * chars
    )
    link_list &= sum_non_boilerplate(content | headline) == 0
    core = _find_core_elements(forest, ~in_boilerplate, headline)
    in_core = forest.within(core)
    outside_content = (
        ~in_content & (sum_non_boilerplate(content)[root] > 0) & ~(headline & in_core)
    )

    ends_sentence = np.array(
        [run.rstrip().endswith((".", "!", "?", "。")) for run in forest.text]
    )
    anchor = forest.cues & dom.ANCHOR > 0
    # In an article detected from layout alone, an anchor or header may mark one of its sections.
    section_header = (forest.cues & dom.HEADER > 0) & (
        forest.below(forest.cues & dom.SUBHEADING) > 0
    )
    definite_boilerplate = (
        forest.cues & (dom.BOILERPLATE | dom.HIDDEN | dom.NAMED_INLINE) > 0
    )
    ambiguous = (
        boilerplate
        & (anchor | section_header)
        & ~definite_boilerplate
        & (forest.below(headline) == 0)
    )
    ambiguous &= forest.within(core & (forest.parent >= 0))
    boilerplate &= definite_boilerplate | ~forest.within(ambiguous)
    in_boilerplate = forest.within(boilerplate)
    chars = sum_non_boilerplate(forest.chars)
    link_chars = sum_non_boilerplate(forest.link_chars)
    is_prose = (sum_non_boilerplate(ends_sentence) > 0) | (chars > _NOTICE_CHARS)
    is_prose &= link_chars < (1 - _LINK_LIST_SHARE) * chars

    text_features = {
        "text": 1,
        "in_marked_content": in_content,
        "beside_marked_content": outside_content,
        "in_marked_boilerplate": in_boilerplate,
        "in_core": in_core,
        "in_link_list": forest.within(link_list),
        "link_share": forest.link_chars / np.maximum(forest.chars, 1),
        "length": np.minimum(forest.chars / 300, 1),
        "ends_sentence": ends_sentence,
        "headline": headline,
        "notice": [
            0 < len(run) < _NOTICE_CHARS and bool(_NOTICE.search(run.lower()))
            for run in forest.text
        ],
        "in_named_phrase": forest.within(forest.cues & dom.NAMED_INLINE > 0),
        "in_named_part": forest.within(forest.cues & dom.NAMED_PART > 0),
        "in_section_header": forest.within(forest.cues & dom.HEADER > 0) & ~headline,
        "in_anchored_prose": forest.within(anchor & is_prose),
        "in_anchored_scraps": forest.within(anchor & ~is_prose),
        "in_doubtful_section": forest.within(ambiguous),
    }
    columns = {
        "element": ~forest.is_text,
        "marked_content": content,
        "marked_boilerplate": boilerplate,
        "around_core": (forest.below(core) > 0) & ~core & ~in_content,
    }
    columns |= {
        name: has_text * np.asarray(values) for name, values in text_features.items()
    }
    return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])


def _find_core_elements(
    forest: DomForest, eligible: np.ndarray, headline: np.ndarray
) -> np.ndarray:
    """Return a mask of the elements that contain the article, based on layout alone.

    Selects the innermost part of the page with both a headline and a sufficient share of the prose.
    Falls back to the innermost element with multiple text runs and most of the prose.
    """

    def select_innermost(mask: np.ndarray) -> np.ndarray:
        return mask & (forest.below(mask) == 1)

    root = forest.roots[forest.page]
    chars = forest.below(forest.chars)
    prose_chars = forest.below(
        (forest.chars - forest.link_chars) * (eligible & ~headline)
    )
    run_counts = forest.below((forest.chars > 0) & eligible)
    titled = (forest.below(headline & eligible) > 0) & (
        prose_chars > _TITLED_SHARE * prose_chars[root]
    )
    titled &= chars < chars[root]
    fallback = (prose_chars > _CORE_SHARE * prose_chars[root]) & (run_counts > 1) | (
        forest.parent < 0
    )
    return np.where(
        forest.below(titled)[root] > 0,
        select_innermost(titled),
        select_innermost(fallback),
    )


def _get_markup_masks(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the elements marked up as content and as boilerplate."""

    def has_cue(flags: int) -> np.ndarray:
        return forest.cues & flags > 0

    root = forest.roots[forest.page]
    headline = forest.within(has_cue(dom.HEADLINE))
    prose_chars = forest.below((forest.chars - forest.link_chars) * ~headline)
    has_headline = forest.below(headline) > 0
    # A form or "sidebar-layout" that wraps the whole article is not boilerplate, despite its name.
    wrapper = has_headline & (
        has_cue(dom.ARTICLE) | (prose_chars > _CORE_SHARE * prose_chars[root])
    )
    wrapper |= forest.below(has_cue(dom.MAIN)) > 0
    in_article = forest.within(has_cue(dom.ARTICLE | dom.NAMED_CONTENT))
    is_section_header = (
        in_article & ~has_headline & (forest.below(has_cue(dom.SUBHEADING)) > 0)
    )
    header = has_cue(dom.HEADER) & ~is_section_header
    # Within a line, code block or article, these cues are handled by separate feature weights.
    has_boilerplate_cue = has_cue(dom.BOILERPLATE) | has_cue(dom.ANCHOR) & ~in_article
    has_boilerplate_cue |= (
        has_cue(dom.NAMED_INLINE)
        & ~_get_inline_mask(forest)
        & ~forest.within(has_cue(dom.CODE))
    )
    boilerplate = (
        has_cue(dom.HIDDEN)
        | has_boilerplate_cue & ~wrapper
        | header & ~(has_headline & in_article)
    )
    # In an article's own header, only the headline counts as content.
    boilerplate |= forest.within(header) & ~has_headline

    # The most specific content marker on each page takes precedence.
    has_text = forest.below(forest.chars * ~forest.within(boilerplate)) > 0
    content = np.zeros_like(has_text)
    article = has_cue(dom.ARTICLE) & ~has_cue(dom.MAIN)
    for candidates in (
        has_cue(dom.NAMED_CONTENT),
        has_cue(dom.MAIN),
        article,
        article & has_headline,
    ):
        candidates &= has_text
        content = np.where(forest.below(candidates)[root] > 0, candidates, content)
    return content, boilerplate


def _get_inline_mask(forest: DomForest) -> np.ndarray:
    """Return a mask of nodes that share a line with text outside any inline boilerplate element."""
    plain_text = (forest.chars > 0) & ~forest.within(forest.cues & dom.NAMED_INLINE > 0)
    return forest.below(np.isin(forest.block, forest.block[plain_text])) > 0


def _label_by_markup(pages: pa.Array) -> pa.Array:
    forest = DomForest(as_strings(pages))
    content, boilerplate = _get_markup_masks(forest)
    in_article = forest.within(
        content & (forest.cues & dom.ARTICLE > 0)
    ) & ~forest.within(boilerplate)
    return pa.array([text or None for text in forest.texts(in_article)], pa.string())


def _fit_articles(pages: pa.Table) -> pa.Table:
    """Fit on markup-labelled pages, augmented with their articles in synthetic layouts."""
    articles = sorted(as_strings(pages["main_text"]))
    # Reversing the words gives filler that resembles prose without matching an article line.
    tokenized_lines = (
        line.split() for article in articles for line in article.split("\n")
    )
    filler = [f"{' '.join(words[::-1][:40])}." for words in tokenized_lines]
    synthetic_pages = [
        (generate_synthetic_page(text, filler, zlib.crc32(text.encode())), text)
        for text in articles
    ]
    return _fit_pages(pages, synthetic_pages)


def _fit_pages(
    pages: pa.Table, synthetic_pages: Sequence[tuple[str, str]] = ()
) -> pa.Table:
    """Maximise the likelihood of the text run labels, treating element states as latent.

    Each page is included twice, with and without markup cues, so the other features learn to
    compensate on pages that have none. ``synthetic_pages`` are (html, text) pairs, included once.
    """
    pages = pages.sort_by([("html", "ascending"), ("main_text", "ascending")])
    examples = list(zip(as_strings(pages["html"]), as_strings(pages["main_text"])))
    html_docs, texts = zip(*examples, *examples, *synthetic_pages)
    forest = DomForest(html_docs)
    forest.cues[forest.page < len(examples)] &= dom.HIDDEN | dom.HEADLINE
    content_lines = [set(text.split("\n")) for text in texts]
    evidence = np.zeros((len(forest.page), 3))
    for nodes, line in forest.lines(~forest.within(forest.cues & dom.HIDDEN > 0)):
        is_content = line in content_lines[forest.page[nodes[0]]]
        evidence[nodes] = _IMPOSSIBLE_LOG_POTENTIAL * (
            (np.arange(3) == CONTENT) != is_content
        )

    features = extract_features(forest)
    prior = ContentModel.prior().parameters
    parameters = prior.copy()
    squared_grad_sum = np.full(prior.shape, 1e-2)
    for _ in range(_STEPS):
        weights, edge_potentials = np.vsplit(parameters, [-3])
        clamped_probs, clamped_counts = compute_marginals(
            forest, features @ weights + evidence, edge_potentials
        )
        model_probs, model_counts = compute_marginals(
            forest, features @ weights, edge_potentials
        )
        gradient = np.vstack(
            [features.T @ (clamped_probs - model_probs), clamped_counts - model_counts]
        ) / len(content_lines)
        gradient -= _PULL_TO_PRIOR * (parameters - prior)
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return pa.table({"pages": [len(pages)], "parameters": [parameters.tobytes()]})


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on markup-labelled pages and extract the main text of every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return (
        ContentModel.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )
