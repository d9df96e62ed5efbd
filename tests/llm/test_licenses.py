"""Licences found by whole texts, single paragraphs and notices."""

import random

import pytest

from tidewater.llm import licenses


@pytest.fixture(scope="module")
def automaton():
    return licenses.LicenseAutomaton()


def labels(automaton, text):
    return {m.label for m in automaton.scan(licenses.words(text.encode()))[1]}


def test_every_whole_text_and_none_of_its_words_shuffled(automaton):
    for path in licenses.TEXTS.glob("*.txt"):
        text = path.read_text()
        assert path.stem.split("-")[0] in labels(automaton, text)
        mixed = text.split()
        random.Random(1).shuffle(mixed)
        assert not labels(automaton, " ".join(mixed))


def test_one_paragraph_tells_the_licence(automaton):
    read = lambda name: (licenses.TEXTS / name).read_text().split("\n\n")
    assert labels(automaton, "// " + read("mit.txt")[-1].replace("\n", "\n// ")) == {"mit"}
    assert labels(automaton, read("isc.txt")[1]) == {"isc"}
    assert labels(automaton, read("unlicense.txt")[1]) == {"unlicense"}


def test_creative_commons_notices_are_told_apart(automaton):
    notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    for added, label in (("", "cc-by"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"), ("-NonCommercial", "cc-by-nc")):
        assert labels(automaton, notice.format(added)) == {label}


def test_places_match_brute_force():
    draw = random.Random(3)
    templates = {"a": tuple(" ".join(draw.choice("xyz") for _ in range(30)) for _ in range(3))}
    automaton = licenses.LicenseAutomaton({}, templates, texts=None)
    sequences = [s for _, s in automaton.templates]
    for i, sequence in enumerate(sequences):
        for end in range(licenses.LEAST_RUN, len(sequence) + 1):
            run, state = sequence[end - licenses.LEAST_RUN:end], 0
            for word in run:
                state = automaton.next[state][automaton.ids[word]]
            assert automaton.places[state] == [
                (t, e) for t, s in enumerate(sequences) for e in range(len(run), len(s) + 1) if s[e - len(run):e] == run]
