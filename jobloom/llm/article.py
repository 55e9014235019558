"""Extract the main article from a page's blocks using its host's known template text."""

from collections import Counter
from itertools import compress

import numpy as np

from jobloom.llm.page_blocks import PROSE_TAGS, Block, Page

_NON_MENU_TAGS = ("p", "h1", "h2", "h3")


def extract_article_text(
    page: Page, template_masks: list[tuple[np.ndarray, np.ndarray]]
) -> str:
    """Return the article text with template tokens removed.

    `template_masks` holds two token masks per block: all template text, and template text in prose.
    The article is the declared article element around the densest non-template text, falling back
    to the whole page.
    """
    if not page.blocks:
        return ""
    main_container = _find_densest_container(
        page, [_covered_fraction(mask) for mask, _ in template_masks]
    )
    root = page.articles[main_container]
    prose_texts, texts = {}, {}
    for i in (
        _get_declared_article_blocks(page, root)
        if root
        else _trim_outer_menus(page.blocks, main_container)
    ):
        block, (mask, prose_mask) = page.blocks[i], template_masks[i]
        if block.place == main_container or (
            block.tag in PROSE_TAGS and page.articles[block.place]
        ):
            prose_texts[i], mask = block.text, prose_mask
        texts[i] = _remove_template_tokens(block.text, mask)
    # If all prose was removed, it is a duplicated article rather than boilerplate, so restore it.
    if not any(texts[i] for i in prose_texts):
        texts |= prose_texts
    return " ".join(filter(None, texts.values()))


def _get_declared_article_blocks(page: Page, root: int) -> list[int]:
    """Return the block indices of a declared article element.

    The headline is prepended if it is in a separate declared article element.
    """
    in_article = []
    for container, parent in enumerate(page.parents):
        in_article.append(container == root or (container > 0 and in_article[parent]))
    indices = [i for i, block in enumerate(page.blocks) if in_article[block.place]]
    selected = list(range(indices[0], indices[-1] + 1))
    headlines = [i for i in range(indices[-1] + 1) if page.blocks[i].tag == "h1"]
    if (
        headlines
        and headlines[-1] < indices[0]
        and page.articles[page.blocks[headlines[-1]].place]
    ):
        selected.insert(0, headlines[-1])
    return selected


def _trim_outer_menus(blocks: list[Block], main_container: int) -> range:
    """Return the range of block indices without leading and trailing navigation links.

    Trailing links are only trimmed after the last prose block of `main_container`.
    """
    non_menu = [
        i
        for i, block in enumerate(blocks)
        if not block.is_link or block.tag in _NON_MENU_TAGS
    ]
    prose = [
        i
        for i, block in enumerate(blocks)
        if block.tag in PROSE_TAGS and 0 < main_container == block.place
    ]
    return range(non_menu[0], max(non_menu + prose) + 1) if non_menu else range(0)


def _find_densest_container(page: Page, template_fractions: list[float]) -> int:
    """Find the container with the most non-template text, favoring declared articles and headlines.

    Ties go to the first container on the page.
    """
    weights, titled_containers = Counter(), set()
    for block, fraction in zip(page.blocks, template_fractions):
        weights[block.place] += (
            len(block.text) * (not block.is_link) * (1 - 0.99 * fraction)
        )
        if block.tag == "h1" and (fraction < 1 or page.articles[block.place]):
            titled_containers.add(page.articles[block.place] or block.place)

    def score_container(container: int) -> tuple:
        in_article = bool(page.articles[container])
        has_title = (page.articles[container] or container) in titled_containers
        return in_article and has_title, weights[container] * 4 ** (
            in_article + has_title
        )

    return max(weights, key=score_container)


def _covered_fraction(mask: np.ndarray) -> float:
    return np.count_nonzero(mask) / len(mask)


def _remove_template_tokens(text: str, is_template: np.ndarray) -> str:
    return (
        " ".join(compress(text.split(" "), ~is_template)) if is_template.any() else text
    )
