"""Main text extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. The ratio is computed per line and
smoothed over neighbouring lines with a Gaussian kernel, then split into two clusters to find the threshold for dense
lines. The content region is the part of the layout that holds most of the dense text. The whole region is extracted,
which keeps its headings, list items and short paragraphs and drops dense text elsewhere, such as reader comments.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import compress, filterfalse, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from millcast.llm.batches import map_texts, counts_to_offsets
from millcast.llm.html_lines import Element, Line, parse_lines

# Weights of a line's text in the scores of its container and the next two ancestors: by default, and near a title.
_VOTES = (1.0, 0.6, 0.3)
_TITLED_VOTES = (4.0, 0.6, 0.3)
# Deeply nested text counts as a container's body text if it is more than this many times as long as the rest.
_NESTED_ODDS = 3
# An element with a title and at most this many characters is treated as a masthead (site name and tagline).
_MASTHEAD_CHARS = 250
# A line with a higher link density is treated as navigation, unless it is in a body text tag.
_MAX_LINK_DENSITY = 0.6
_BODY_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre td th".split())


def extract_main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract the article text from a full page, without menus, headers, footers, adverts, forms, comments or markup.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are joined
    with newlines. A page that is null, empty or has no article returns an empty string. ``sigma`` is the standard
    deviation of the smoothing kernel, in lines. The result depends on no other column.
    """
    if sigma <= 0:
        raise ValueError("sigma must be above 0")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), sigma) for page in pages], pa.string()
        )

    return map_texts(extract_batch, "string", html)


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    lines, boilerplate = parse_lines(html)
    is_candidate = _content_candidate_mask(lines, boilerplate)
    if not is_candidate.any():
        return ""
    ratios = is_candidate * np.array(
        [max(len(line.text) - line.linked, 1) / max(line.tags, 1) for line in lines]
    )
    smoothed = gaussian_smooth(ratios, sigma)
    is_dense = is_candidate & (smoothed >= cluster_threshold(smoothed[is_candidate]))
    return "\n".join(
        lines[idx].text for idx in _find_content_region(lines, is_dense, is_candidate)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, using symmetric padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(
        np.pad(values, radius, mode="symmetric"), kernel / kernel.sum(), mode="valid"
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters.

    One centroid is fixed at 0, which allows all values to fall in the other cluster.
    """
    descending = np.sort(values)[::-1]
    # Reassigning the k largest values from 0 to their mean reduces the squared error by sum ** 2 / k.
    gains = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[: gains.argmax() + 1].mean() / 2


def _content_candidate_mask(
    lines: Sequence[Line], boilerplate: Sequence[Element]
) -> np.ndarray:
    """Return a mask of the lines that could be content, excluding boilerplate and navigation links."""
    passes_link_filter = np.array(
        [
            line.linked <= _MAX_LINK_DENSITY * len(line.text)
            or line.tag in _BODY_TEXT_TAGS
            for line in lines
        ],
        dtype=bool,
    )

    def mask_excluding(elements: Iterable[Element]) -> np.ndarray:
        mask = passes_link_filter.copy()
        for element in elements:
            mask[element.first : element.end] = False
        return mask

    char_counts = np.array([len(line.text) - line.linked for line in lines], dtype=int)
    char_offsets = counts_to_offsets(char_counts)
    title_offsets = counts_to_offsets(np.array([line.tag == "h1" for line in lines]))
    char_threshold = max(
        char_counts[mask_excluding(boilerplate)].sum(), _MASTHEAD_CHARS
    )

    def wraps_article(element: Element) -> bool:
        """Check whether suspected boilerplate actually wraps the article.

        A form, or an element with a class like "with-sidebar", may hold the title and more text than the rest.
        """
        n_titles, n_chars = (
            offsets[element.end] - offsets[element.first]
            for offsets in (title_offsets, char_offsets)
        )
        return (
            not element.furniture
            and (n_titles > 0 or element.tag in ("article", "main"))
            and n_chars > char_threshold
        )

    return mask_excluding(filterfalse(wraps_article, boilerplate))


def _find_main_container(
    lines: Sequence[Line], is_dense: np.ndarray, title_indices: Sequence[int]
) -> Element:
    """Return the container with the most dense text, or its enclosing article. Titles only boost that text's weight."""
    title_containers = {
        ancestor
        for idx in title_indices
        for ancestor in islice(_iter_containers(lines[idx].container), 2)
    }
    in_titled_article = np.zeros(len(lines), dtype=bool)
    for container in title_containers:
        in_titled_article[container.first : container.end] |= container.tag == "article"
    chars_by_parent, scores = Counter(), Counter()
    for line, in_article in compress(
        zip(lines, in_titled_article.tolist(), strict=True), is_dense
    ):
        parent = _effective_container(line)
        chars_by_parent[
            parent,
            _TITLED_VOTES if in_article or parent in title_containers else _VOTES,
        ] += (
            len(line.text) - line.linked
        )
    for (parent, weights), n_chars in chars_by_parent.items():
        for container, weight in zip(_iter_containers(parent), weights, strict=False):
            scores[container] += weight * n_chars
    best = max(scores, key=scores.get)
    return next(
        (
            container
            for container in _iter_containers(best)
            if container.tag == "article"
        ),
        best,
    )


def _find_content_region(
    lines: Sequence[Line], is_dense: np.ndarray, is_candidate: np.ndarray
) -> list[int]:
    """Return the indices of the candidate lines in the main container and its sibling sections, plus their title."""
    title_indices = [
        idx for idx in np.flatnonzero(is_candidate) if lines[idx].tag == "h1"
    ]
    main_container = _find_main_container(lines, is_dense, title_indices)
    sections = dict.fromkeys(
        [
            main_container,
            *(
                line.container
                for line in lines
                if _section_key(line.container) == _section_key(main_container)
            ),
        ]
    )
    region = sorted(
        idx
        for section in sections
        for idx in _trim_boilerplate(lines, section, is_dense, is_candidate)
    )

    def belongs_to_other_article(title_idx: int) -> bool:
        """Check whether the title belongs to an article with its own text, such as a teaser, before the region."""
        return any(
            container.tag == "article"
            and container.end <= region[0]
            and is_candidate[title_idx + 1 : container.end].any()
            for container in islice(_iter_containers(lines[title_idx].container), 2)
        )

    if region and not set(title_indices) & set(region):
        region[:0] = [
            idx
            for idx in title_indices
            if idx < region[0] and not belongs_to_other_article(idx)
        ][-1:]
    return region


def _section_key(element: Element) -> Hashable:
    """Return a key that groups an article's sections: sibling ``div``s that share a class or each wrap one block."""
    is_section = element.tag == "div" and (
        element.classes
        or (element.end - element.first == 1 and not element.has_bare_text)
    )
    return (element.container, element.classes) if is_section else element


def _trim_boilerplate(
    lines: Sequence[Line],
    section: Element,
    is_dense: np.ndarray,
    is_candidate: np.ndarray,
) -> list[int]:
    """Return the indices of a section's candidate lines, dropping the elements before and after its body text.

    Body text consists of the section's direct lines, its title, and the dense lines after the title that use its
    dominant block tag. Deeply nested lines, such as comments, count only if they hold most of the dense text.
    """
    candidates = [idx for idx in range(section.first, section.end) if is_candidate[idx]]
    shallow_containers = {
        element
        for element in {lines[idx].container for idx in candidates}
        if section in islice(_iter_containers(element), 2)
    }
    chars_by_tag = Counter()
    chars_by_is_shallow = Counter()
    for line in (lines[idx] for idx in candidates if is_dense[idx]):
        chars_by_tag[line.tag] += len(line.text)
        chars_by_is_shallow[line.container in shallow_containers] += len(line.text)
    dominant_tag = max(chars_by_tag, key=chars_by_tag.get, default=None)
    include_nested = (
        chars_by_is_shallow[False] > _NESTED_ODDS * chars_by_is_shallow[True]
    )
    title_idx = next((idx for idx in candidates if lines[idx].tag == "h1"), -1)

    def is_body_text(idx: int) -> bool:
        line = lines[idx]
        in_body = _effective_container(line) is section or (
            is_dense[idx] and (include_nested or line.container in shallow_containers)
        )
        return (
            line.container is section
            or idx == title_idx
            or (idx > title_idx and line.tag == dominant_tag and in_body)
        )

    body_keys = {
        _section_key(lines[idx].container) for idx in filter(is_body_text, candidates)
    }
    body_indices = [
        idx for idx in candidates if _section_key(lines[idx].container) in body_keys
    ] or candidates
    return [idx for idx in candidates if body_indices[0] <= idx <= body_indices[-1]]


def _effective_container(line: Line) -> Element:
    """Return the line's container, or its parent if it is a single-line ``div`` or ``td`` used as a paragraph."""
    is_only_line = (
        line.container.end - line.container.first == 1
        and line.container.tag == line.tag
    )
    return (
        line.container.container
        if is_only_line and line.tag in ("div", "td")
        else line.container
    )


def _iter_containers(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestor containers, innermost first, skipping non-article ones that add no lines."""
    prev_span = None
    while element is not None:
        if (element.first, element.end) != prev_span or element.tag == "article":
            yield element
        prev_span = (element.first, element.end)
        element = element.container
