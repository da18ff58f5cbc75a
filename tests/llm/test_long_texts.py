"""Texts made up to be slow: the work must grow with their length only."""

from __future__ import annotations

import time

import pytest
from emporia.llm import personal, template
from emporia.llm.tokens import encode, tokenizer_file

SIZE = 1 << 20


@pytest.mark.parametrize("text", [
    "(at)" + " " * SIZE + "(at)", "a dot " * (SIZE // 6), "x at " * (SIZE // 5), "a at b dot c " * (SIZE // 13),
    "one two three four " * (SIZE // 19), "( " * (SIZE // 2), "a@" * (SIZE // 2), "a (dot) " * (SIZE // 8) + "(at) b (dot) com"])
def test_personal_data_in_long_lines(text):
    start = time.process_time()
    personal.masked(text)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("page", [
    "<a " * (SIZE // 3), "<!x " * (SIZE // 4), "<a x=\"1\" " * (SIZE // 9) + "'>", "<object>" * (SIZE // 8),
    "<div>" * (SIZE // 10) + "</b1>" * (SIZE // 10), "<div>" * (SIZE // 5), "</p>" * (SIZE // 4), "<a \"" * (SIZE // 4)])
def test_pages_of_broken_tags(page):
    start = time.process_time()
    template.blocks(page)
    assert time.process_time() - start < 20


def test_addresses_with_any_number_of_disguised_parts():
    name = " (dot) ".join("abcdefghijklmnop")
    assert personal.masked(f"to {name}   [at]  example     dot   com, now") == "to [email], now"


@pytest.mark.parametrize("page,text", [
    ("<form><nav>menu</nav><article><p>One.</p></article></form>", "One."),
    ("<article><p>One.</p><select><p>Two.</p></article>", "One.\nTwo."),
    ("<form><p>Your name</p></form><div><p>One.</p></div>", "One.")])
def test_forms_and_unclosed_parts_keep_the_article(page, text):
    assert template.slot_text(page, ()) == text


def test_special_tokens_in_a_text():
    assert encode("a<|endoftext|>b", tokenizer_file()).tolist()[1:-1] == [50256]
