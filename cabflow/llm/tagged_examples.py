"""A small labelled table for the tagger of personal data.

All names, numbers and addresses are invented. Sentences come from patterns with places to fill; each
pattern is filled several times, and the words filled in carry the tags.
"""

from __future__ import annotations

import random

_FIRST = ("Ana", "Bruno", "Carla", "David", "Elena", "Farid", "Greta", "Hugo", "Irene", "Jonas", "Katrin", "Luis",
          "Maya", "Noah", "Olga", "Pierre", "Rosa", "Stefan", "Tara", "Viktor")
_LAST = ("Almeida", "Becker", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Haddad", "Ivanov", "Jensen", "Keller",
         "Lopez", "Moreau", "Novak", "Okafor", "Petrov", "Quinn", "Rossi", "Smith", "Weber")
_HOSTS = ("example", "mailbox", "office", "post", "home")

_WITH_PERSONAL_DATA = (
    "My name is {name} and I live near the river.",
    "Hello, my name is {name}.",
    "her name is {name}, as far as we know",
    "Please ask for Mr. {name} at the desk.",
    "We spoke with Mrs. {name} about the house.",
    "The form was signed by Ms. {name} on Monday.",
    "Dr. {name} will see you at ten.",
    "Dear {name}, thank you for the letter.",
    "Patient name: {name} was seen today.",
    "Contact {name} for more details.",
    "My name is {name}. I work here.",
    "Please contact {name}. Thank you for the help.",
    "Dear {name}. Here is the letter.",
    "My name is {name}! What is yours?",
    "Call {phone}. Ask for the desk.",
    "Mail {email}! We will write back.",
    "Please call {phone} after six.",
    "Call me at {phone} or write a letter.",
    "You can reach us by phone at {phone}, every day.",
    "Phone: {phone}",
    "tel. {phone} (office hours only)",
    "My number is {phone}.",
    "For help call {name} at {phone}.",
    "Write to {email} for a copy.",
    "You can mail me: {email}.",
    "Email {email} with your question.",
    "my address is {email} if you need it",
    "Contact {name} by mail, {email}, or by phone, {phone}.",
)
_WITHOUT = (
    "The river runs past the old house and into the sea.",
    "Thank you for the letter. We will write again on Monday.",
    "The office is open every day at ten, and the desk is near the door.",
    "North Sea Company and New York Times reported the story.",
    "In the Old Town, Market Street and Station Road are closed.",
    "The United Nations met in Geneva. Many States agreed.",
    "Chapter One. The Long Way Home. Then it rained.",
    "Last Monday The Green Party won in Upper Valley.",
    "It happened on {date} at 10:30, and again at 18:45.",
    "The order {long} was shipped on {date}.",
    "Card {card} was declined, so was {card}.",
    "Version 10.2.14 fixed error 40412 in 2019.",
    "The price rose from 1,200 to 3,450.75 in 12 months.",
    "Rows | 12 | 4051 | 88.2 | total | 9312",
    "Key = \"{hex}\" and token {hex} are not words.",
    "WARNING! DO NOT OPEN! BIG SALE! BUY NOW!",
    "we looked at the dot on the map for a while",
    "He was at home. At noon he left.",
    "Ask for the key at the desk. Call again later.",
    "the name of the town is old, and so is the name of the road",
    "What is your name? My name is not important.",
    "### ones*** and twos&&& or $$$ threes%%%",
    "Él vive en la casa. Élan, Über und Ärger sind Wörter.",
    "Copyright 2019 The Authors. All Rights Reserved.",
    "Page 12 of 340. See Table 4 and Figure 11.",
    "This is London. He is Dutch, she is. It is Monday.",
    "What it is. Then it rained. What a day this is. Nobody knew.",
    "here we are. There they go, here. Over and out.",
    "{title} for it, by the road. {title} in {title}, and by noon.",
    "It was by {title}. {title} of the hill. {title}. Was it?",
    "{title} {title} {title} on the wall by the door, for {title}.",
    "In {title}. {title} {title} was at the sea, by and by.",
    "They came by. {title}, for one, was late. By. {title} as the last.",
    "{title}, at the house. {title}. {title}. For. {title} is it.",
    "Ha Ha Ha Ha Ha", "No No No No No No No", "Well Done Well Done Well Done",
    "ISBN 978-3-16-148410-0, second edition",
    "The team won 3-2 and then 10-12 in the second game.",
    "Server 10.0.0.14 sent 404 bytes to mail7.example.com again",
)


def _digits(rng: random.Random, form: str) -> str:
    return "".join(rng.choice("0123456789") if c == "9" else c for c in form)


def _filling(rng: random.Random, what: str) -> str:
    if what == "name":
        first, last = rng.choice(_FIRST), rng.choice(_LAST)
        return rng.choice((f"{first} {last}", f"{first} {last}", last, f"{first} {rng.choice(_LAST)} {last}"))
    if what == "phone":
        return _digits(rng, rng.choice(("999-999-9999", "(999) 999-9999", "999 999 9999", "999.999.9999", "099 9999999")))
    if what == "email":
        user, host = rng.choice(_FIRST).lower(), rng.choice(_HOSTS)
        return rng.choice((f"{user} at {host} dot com", f"{user} (at) {host} (dot) org", f"{user} [at] {host}.com"))
    if what == "title":  # Any capitalised word.
        return "".join(rng.choices("aeiourstnlh", k=rng.randint(2, 9))).capitalize()
    if what == "hex":
        return "".join(rng.choice("0123456789abcdef") for _ in range(32))
    return _digits(rng, {"date": "2099-09-19", "long": "999999999", "card": "9999999999999999"}[what])


def examples(fillings: int = 10, seed: int = 7) -> list[tuple[list[str], list[str]]]:
    """``(words, tags)`` of every sentence, each pattern filled ``fillings`` times."""
    rng = random.Random(seed)
    found = []
    for pattern in _WITH_PERSONAL_DATA + _WITHOUT:
        for _ in range(fillings if "{" in pattern else 3):
            words, tags = [], []
            for word in pattern.split(" "):
                before, brace, rest = word.partition("{")
                what, _, after = rest.partition("}")
                filled = (before + _filling(rng, what) + after if brace else word).split(" ")
                words += filled
                tags += [f"{'I' if i else 'B'}-{what}" if what in ("name", "phone", "email") else "O"
                         for i in range(len(filled))]
            found.append((words, tags))
    return found
