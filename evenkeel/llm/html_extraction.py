"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor containers with
decreasing weight. A container's score is discounted by its link density. The highest-scoring container is selected,
along with any siblings that continue its content.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.expressions import sanitize_text
from evenkeel.llm.html_tree import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    CONTENT_WORDS,
    HEADINGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from evenkeel.llm.workers import map_column
from evenkeel.operators.columns import require_columns

# Fraction of a paragraph's score added to each ancestor container, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
COMMAS = ",，、،"
# Shorter blocks have their score scaled down; longer blocks get a capped length bonus.
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
# Score multipliers for containers with a title or a content-like name, and for blocks in a comment thread.
CONTENT_BONUS = 2
COMMENT_THREAD_PENALTY = 0.1
MAX_BYLINE_CHARS = 60
# Fraction of the best score that a sibling needs to be included.
SIBLING_SCORE_RATIO = 0.25
# A group of blocks above this link density is treated as a menu.
MENU_LINK_DENSITY = 0.5


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line; empty if the page is all boilerplate."""
    page = _remove_boilerplate(parse_page(html))
    link_density = _link_densities(page)
    scores = _score_containers(page, link_density)
    best = max(scores, key=scores.get, default=None)
    if best is None or not scores[best]:
        return ""
    root = _find_article_root(page, best)
    siblings = (
        element for element in page.elements[1:] if element.parent is root.parent
    )
    selected = {
        root,
        *(
            other
            for other in siblings
            if _is_continuation(root, other, scores[other] / scores[best])
        ),
    }
    selected.update(_find_preceding_title(page, root))

    content = set()
    for element in page.elements:
        # A single linked paragraph or heading inside the article still counts as content.
        is_line = element.parent in content and (
            element.tag in HEADINGS or element.tag in ("p", "li", "td", "th", "tr")
        )
        is_menu = (
            link_density[element] > MENU_LINK_DENSITY
            and element not in (root, best)
            and not is_line
        )
        if (element in selected or element.parent in content) and not is_menu:
            content.add(element)
    return "\n".join(block.text for block in page.blocks if block.owner in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each page's full ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Null, empty and malformed pages yield any recoverable text or an empty string, and there is no page size limit.
    Score ties go to the first container. Rows are processed independently without a shuffle: duplicates are
    preserved and empty input yields empty output. Other columns pass through unchanged, including nulls; an
    existing ``text`` column is overwritten.
    """
    require_columns(pages, ["html"])

    def extract_batch(html: pa.Array) -> Iterable[str]:
        return map(main_text, html.to_pylist())

    return pages.withColumn(
        "text",
        map_column(
            pages.sparkSession, sanitize_text("html"), extract_batch, pa.string()
        ),
    )


def _subtree_totals(
    page: Page, values: Iterable[tuple[Element, float]]
) -> Counter[Element]:
    """Sum the values over each element and its descendants."""
    totals = dict.fromkeys(page.elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return Counter(totals)


def _find_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching ``predicate`` and all their descendants."""
    matches = set()
    for element in page.elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def _find_with_ancestors(page: Page, tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    matches = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in matches:
            matches.update((element, element.parent))
    return matches


def _remove_boilerplate(page: Page) -> Page:
    """Drop blocks inside elements whose tag or name marks them as boilerplate, except the article's own headings.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. Such a wrapper is not treated
    as boilerplate if it contains the ``main`` element, or the page's text and (unless it is a form) its title.
    """
    has_main, has_article, has_title = (
        _find_with_ancestors(page, tag) for tag in ("main", "article", "h1")
    )
    paragraph_counts = _subtree_totals(
        page, ((block.owner, block.owner.tag == "p") for block in page.blocks)
    )
    in_article = _find_subtrees(
        page,
        lambda element: element.tag
        == ("article" if element in has_article else "main"),
    )

    def get_boilerplate_markers(element: Element) -> frozenset[str]:
        markers = (element.words & BOILERPLATE_WORDS) | (
            BOILERPLATE_TAGS & {element.tag}
        )
        if not markers or element.tag == "body" or element in has_main:
            return frozenset()
        has_text = element in has_article or paragraph_counts[element] > max(
            1, paragraph_counts[page.elements[0]] / 2
        )
        return (
            frozenset()
            if has_text and (element in has_title or markers == {"form"})
            else markers
        )

    boilerplate = {
        element: markers
        for element in page.elements
        if (markers := get_boilerplate_markers(element))
    }
    article_headers = {
        element
        for element, markers in boilerplate.items()
        if markers == {"header"}
        and (element in in_article or element.words & (CONTENT_WORDS - {"main"}))
    }
    dropped = _find_subtrees(
        page, lambda element: element in boilerplate and element not in article_headers
    )
    dropped |= {
        element
        for element in _find_subtrees(page, article_headers.__contains__)
        if element.tag not in HEADINGS
    }
    return Page(
        page.elements, [block for block in page.blocks if block.owner not in dropped]
    )


def _link_densities(page: Page) -> dict[Element, float]:
    total_chars = _subtree_totals(
        page, ((block.owner, len(block.text)) for block in page.blocks)
    )
    link_chars = _subtree_totals(
        page, ((block.owner, block.link_chars) for block in page.blocks)
    )
    return {
        element: link_chars[element] / (total_chars[element] or 1)
        for element in page.elements
    }


def _score_block(block: Block) -> float:
    non_link_chars = len(block.text) - block.link_chars
    score = (
        1
        + sum(map(block.text.count, COMMAS))
        + min(non_link_chars / CHARS_PER_POINT, MAX_LENGTH_POINTS)
    )
    return score * min(1, non_link_chars / FULL_PARAGRAPH_CHARS)


def _score_containers(
    page: Page, link_density: dict[Element, float]
) -> Counter[Element]:
    """Score each container. Lists, quotes and tables are not containers; they count toward the enclosing one."""
    nearest = {None: None}
    for element in page.elements:
        nearest[element] = (
            nearest[element.parent] if element.tag in PROSE_TAGS else element
        )

    scores = Counter()
    in_thread = _find_subtrees(page, _find_comment_posts(page).__contains__)
    title_containers = {
        nearest[block.owner] for block in page.blocks if block.owner.tag == "h1"
    }
    for block in page.blocks:
        container = nearest[block.owner]
        score = _score_block(block) * (
            COMMENT_THREAD_PENALTY if block.owner in in_thread else 1
        )
        for weight in ANCESTOR_WEIGHTS:
            scores[container] += weight * score
            if (container := nearest[container.parent]) is None:
                break
    for container in scores:
        is_content = container.tag in (
            "article",
            "main",
        ) or not container.words.isdisjoint(CONTENT_WORDS)
        is_content |= container in title_containers and not _is_page_level(container)
        scores[container] *= (1 - link_density[container]) * (
            CONTENT_BONUS if is_content else 1
        )
    return scores


def _find_comment_posts(page: Page) -> set[Element]:
    """Detect unlabelled user comments by structure: sibling containers that all start with a similar byline."""
    block_counts = _subtree_totals(page, ((block.owner, 1) for block in page.blocks))
    first_blocks = {}
    for block in page.blocks:
        element = block.owner
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent

    def is_post(element: Element) -> bool:
        text, _, owner = first_blocks[element]
        is_byline = (
            len(text) <= MAX_BYLINE_CHARS
            and owner.tag not in ("h1", "h2", "h3")
            and text[-1] not in ".!?"
        )
        return is_byline and block_counts[element] > 1

    def is_thread(siblings: list[Element]) -> bool:
        signatures = {
            (element.tag, first_blocks[element].owner.tag) for element in siblings
        }
        return (
            len(siblings) > 1 and len(signatures) == 1 and all(map(is_post, siblings))
        )

    children_by_parent = defaultdict(list)
    for element in first_blocks:
        if element.tag in ("div", "li", "article"):
            children_by_parent[element.parent].append(element)
    return {
        post
        for siblings in filter(is_thread, children_by_parent.values())
        for post in siblings
    }


def _is_page_level(element: Element) -> bool:
    return element.tag in ("", "body")


def _find_article_root(page: Page, best: Element) -> Element:
    """Return the article enclosing the best container, or else its outermost enclosing section or plain wrapper."""
    article = best
    while article and article.tag != "article":
        article = article.parent
    if article:
        return article
    block_counts = _subtree_totals(page, ((block.owner, 1) for block in page.blocks))
    while best.parent and (
        best.parent.tag == "section" or block_counts[best.parent] == block_counts[best]
    ):
        best = best.parent
    return best


def _is_continuation(root: Element, sibling: Element, score_ratio: float) -> bool:
    """Return whether a sibling of the article root belongs to the same article."""
    is_similar = (sibling.tag, sibling.classes) == (root.tag, root.classes)
    if root.tag in ("article", "main"):
        return is_similar and score_ratio >= SIBLING_SCORE_RATIO
    is_next_part = is_similar and (root.tag == "section" or bool(root.classes))
    is_unwrapped_prose = sibling.tag in PROSE_TAGS and not _is_page_level(root.parent)
    return is_next_part or is_unwrapped_prose or score_ratio >= SIBLING_SCORE_RATIO


def _find_preceding_title(page: Page, root: Element) -> list[Element]:
    """Return the title immediately preceding ``root``, unless ``root`` starts with its own heading."""
    subtree = _find_subtrees(page, lambda element: element is root)
    owners = [block.owner for block in page.blocks]
    start = next(index for index, owner in enumerate(owners) if owner in subtree)
    return [
        owner
        for owner in owners[start - 1 : start]
        if owner.tag == "h1" and owners[start].tag not in HEADINGS
    ]
