"""Main text of unusual and broken pages, and a second reading of well-formed ones."""

from __future__ import annotations

import random
import time
from html.parser import HTMLParser

import pytest

from quarry.llm.html_text import main_text

ENGLISH = "The cat sat on the mat and it was the best of all the mats that we have ever seen in this house. "
POLISH = "Kot leżał wczoraj przed domem, ponieważ słońce świeciło mocno i nikt nie chciał wpuścić zwierzęcia do środka. "
RUSSIAN = "Кошка лежала перед домом, потому что солнце светило ярко и никто не хотел впускать животное внутрь. "
CHINESE = "昨天下午那只猫一直躺在房子前面晒太阳，因为天气很好，没有人愿意让它进屋里去睡觉。" * 2


@pytest.mark.parametrize("sentence", [ENGLISH, POLISH, RUSSIAN, CHINESE])
def test_article_is_found_in_any_language(sentence):
    text = sentence.strip() * 3
    menu = "".join(f"<li><a href=/{i}>Menu {i}</a></li>" for i in range(9))
    for page in (
        f"<ul>{menu}</ul><p>{text}</p><p>{text}</p>",
        f"<form action=/post><input name=state><ul>{menu}</ul><select><option>A</select><p>{text}</p><p>{text}</p></form>",
        f"<ul>{menu}</ul><div class='content-sidebar-wrap'><p>{text}</p><p>{text}</p></div>",
    ):
        assert main_text(page) == f"{text}\n{text}", page


def test_wrapper_outweighs_its_intro():
    page = f"<p>{ENGLISH * 3}</p><div class='content-sidebar-wrap'><p>{ENGLISH * 9}</p></div>"
    assert main_text(page) == f"{(ENGLISH * 3).strip()}\n{(ENGLISH * 9).strip()}"
    page = f"<p>{ENGLISH * 6}</p><div class='sidebar'><p>{ENGLISH * 3}</p></div><div id=comments><p>{ENGLISH * 9}</p></div>"
    assert main_text(page) == (ENGLISH * 6).strip()


def test_short_pages_keep_their_text():
    assert main_text(f"<p>{ENGLISH}</p>") == ENGLISH.strip()
    assert main_text("<div><a href=/>Home</a></div><p>Closed today.</p>") == "Closed today."


@pytest.mark.parametrize(
    "piece", ["<a ", "<a '", '<a "', "<svg>", "<div>", "</p>", "<span class=ad>", "<div class=ad>x", "<p></i>", "<!-", "&", "<nav><b>"]
)
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    main_text(f"{piece * 20_000}{'<div></div>' * 20_000}{'</x>' * 20_000}")
    assert time.process_time() - start < 10


def test_open_quote_ends_at_the_tag():
    assert main_text(f"<article><p title=\"x>{ENGLISH}</p></article>") == ENGLISH.strip()


class Plain(HTMLParser):
    """Text of the article's paragraphs, by the standard library's parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.open = [], []

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img"):
            self.open.append(tag)
        if tag in ("p", "h1"):
            self.lines.append("")
        elif tag == "br":
            self.lines[-1] += " "

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        if "article" in self.open and {"p", "h1"} & set(self.open) and not {"aside", "script"} & set(self.open):
            self.lines[-1] += data


def test_second_reading_agrees():
    draw = random.Random(5)
    inline = ["and", "the", "of", "cats &amp; dogs", "<b>bold</b>", "<i>a&nbsp;b</i>", "x<br>y", "caf&eacute;", "<img src='>'>", "&#8364;5", "\n  it"]
    for _ in range(200):
        parts = []
        for _ in range(draw.randint(1, 6)):
            words = " ".join(draw.choice(inline) for _ in range(draw.randint(1, 60)))
            parts.append(draw.choice([f"<p>{words}</p>", f"<p>{words}</p>", f"<h1 class=\"a>b\">{words}</h1>", "<aside><p>no</p></aside>", "<script>'<p>'</script>"]))
        page = f"<nav><p>menu</p></nav><article>{''.join(parts)}</article><footer><p>end</p></footer>"
        plain = Plain()
        plain.feed(page)
        lines = [" ".join(line.split()) for line in plain.lines]
        short = [len(line) < 70 for line in lines if line]
        if not any(short) or all(short):  # neighbours decide nothing here
            assert main_text(page) == "\n".join(line for line in lines if line)
