"""Main text extraction from web pages using tag-path ratios (based on Wu et al., 2013).

The blocks of an article share a few root-to-leaf tag paths, and those paths contain long, punctuated text. Text length
and punctuation counts are aggregated per path and converted to ratios. Each ratio is smoothed over the path tree, so
that an article's paragraphs raise the scores of its headings and lists. The ratios are combined into one score, and
paths scoring close to the maximum are kept. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadpulse.llm.markup import ParsedPage, TagPath

_PUNCTUATION = ".,;:!?…。，、！？؟।"
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Elements used for text structure rather than page layout.
_TEXT_TAGS = _PROSE_TAGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure header hgroup li ol pre summary table tbody td tfoot th "
    "thead tr ul".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
# Tags and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Decay factors for propagating a ratio between a path and its parent: text structure, inside an article, and layout.
_TEXT_PASSAGE = 0.98
_ARTICLE_PASSAGE = 0.85
_LAYOUT_PASSAGE = 0.2
# Geometric mean weights: length outweighs punctuation, and per-parent ratios outweigh per-block ratios.
_LENGTH_SHARE = _PARENT_SHARE = 0.75
# Weight of text outside the article, on pages that have an article element.
_NON_ARTICLE_WEIGHT = 0.05
_MAX_LINK_DENSITY = 0.7


def main_text(html: Column, threshold: float = 0.5) -> Column:
    """Extract the main text of each full HTML page, joining its blocks with spaces in document order.

    Character references are decoded and whitespace is collapsed. Paths scoring at least ``threshold`` times the top
    score are kept. Null, empty or textless pages return an empty string. Malformed HTML is parsed best-effort.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py() or "", threshold) for page in pages],
            pa.string(),
        )

    return extract(html)


def extract_main_text(source: str, threshold: float = 0.5) -> str:
    page = ParsedPage(source, unwanted=_BOILERPLATE_NAMES)
    # Drop link-heavy blocks, except paragraphs and headings, whose link density is checked per path below.
    candidate_blocks = [
        b
        for b in page.blocks
        if b.path.tag in _PROSE_TAGS
        or not _has_high_link_density(b.link_chars, len(b.text))
    ]
    block_counts = Counter()
    char_counts = Counter()
    link_char_counts = Counter()
    punctuation_counts = Counter()
    for block in candidate_blocks:
        block_counts[block.path] += 1
        char_counts[block.path] += len(block.text)
        link_char_counts[block.path] += block.link_chars
        punctuation_counts[block.path] += sum(map(block.text.count, _PUNCTUATION))

    article_paths, boilerplate_paths = _classify_paths(page, char_counts)
    paths = [path for path in block_counts if path not in boilerplate_paths]
    paths = [
        path
        for path in paths
        if path.tag == "h1"
        or not _has_high_link_density(link_char_counts[path], char_counts[path])
    ]
    has_article = not article_paths.isdisjoint(paths)
    weights = {
        path: _NON_ARTICLE_WEIGHT if has_article and path not in article_paths else 1.0
        for path in paths
    }
    weighted_lengths = {
        path: weights[path] * (char_counts[path] - link_char_counts[path] + 1)
        for path in paths
    }
    weighted_punctuation = {
        path: weights[path] * (punctuation_counts[path] + 1) for path in paths
    }

    # Per-block ratios favor prose over labels. Per-parent ratios favor one long article over many comments or teasers.
    parent_counts = {path: (path.parent or path).elements for path in paths}
    scores = dict.fromkeys(paths, 1.0)
    for totals, feature_weight in (
        (weighted_lengths, _LENGTH_SHARE),
        (weighted_punctuation, 1 - _LENGTH_SHARE),
    ):
        for counts, exponent in (
            (parent_counts, feature_weight * _PARENT_SHARE),
            (block_counts, feature_weight * (1 - _PARENT_SHARE)),
        ):
            ratios = _smooth_ratios(
                page,
                {path: totals[path] / counts[path] for path in paths},
                article_paths,
            )
            scores = {
                path: score * ratios[path] ** exponent for path, score in scores.items()
            }
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text
        for block in candidate_blocks
        if scores.get(block.path, -1) >= min_score
    )


def _has_high_link_density(link_chars: int, total_chars: int) -> bool:
    return link_chars > _MAX_LINK_DENSITY * total_chars


def _classify_paths(
    page: ParsedPage, char_counts: Counter
) -> tuple[set[TagPath], set[TagPath]]:
    """Return the paths inside an article element and the paths inside boilerplate, such as menus and comments.

    An element containing the page's title and most of its text is treated as a wrapper, even with a boilerplate name.
    """
    subtree_chars = Counter(char_counts)
    title_paths = {path for path in page.paths if path.tag in ("h1", "main", "body")}
    for path in reversed(page.paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in title_paths:
            title_paths.add(path.parent)
    article_paths, boilerplate_paths = set(), set()
    for path in page.paths[1:]:
        boilerplate_markers = (_BOILERPLATE_TAGS & {path.tag}) | (
            _BOILERPLATE_NAMES & path.names
        )
        if path.parent in article_paths:
            boilerplate_markers -= {"header"}
        if path.parent in article_paths or path.tag in _ARTICLE_TAGS:
            article_paths.add(path)
        is_wrapper = (
            path in title_paths
            and 2 * subtree_chars[path] > subtree_chars[page.paths[0]]
            and path.tag != "header"
        )
        if path.parent in boilerplate_paths or (boilerplate_markers and not is_wrapper):
            boilerplate_paths.add(path)
    return article_paths, boilerplate_paths


def _smooth_ratios(
    page: ParsedPage, ratios: dict[TagPath, float], article_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate ratios through the path tree, decaying at each edge, and return the maximum for each path."""

    def get_decay_factor(path: TagPath) -> float:
        if path.tag in _TEXT_TAGS and not path.is_box:
            return _TEXT_PASSAGE
        return (
            _ARTICLE_PASSAGE
            if path.parent in article_paths and path.tag not in _ARTICLE_TAGS
            else _LAYOUT_PASSAGE
        )

    smoothed = dict.fromkeys(page.paths, 0.0) | ratios
    for path in reversed(page.paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], get_decay_factor(path) * smoothed[path]
        )
    for path in page.paths[1:]:
        smoothed[path] = max(
            smoothed[path], get_decay_factor(path) * smoothed[path.parent]
        )
    return smoothed
