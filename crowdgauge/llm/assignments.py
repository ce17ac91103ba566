"""Lexer for the assignment syntax common to source code and configuration files.

    name = "text"     name := "text"        name: text        table["name"] = "text"
    name => 'text'    name: str = "text"    "name": "text"    #define NAME "text"
    --name=text       <name>text</name>     name: Bearer text scheme://user:text@host

A value concatenates strings, bare words and previously assigned names with `+`, `.`, `..` or `||`.
Triple-quoted strings and YAML block scalars may span multiple lines.
The lexer is language-agnostic, so a snippet embedded in prose is handled like a whole file.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Every assignment contains one of these markers, so text without any can skip lexing.
MARKER_PATTERN = r"[:=<]|#define"

_NAME = r"[A-Za-z_][\w.-]*"
_TARGET = re.compile(
    rf"""
      \#define[ \t]+(?P<macro>\w+)[ \t]+
    | <(?P<element>{_NAME})>
    | (?<![\w.-]) -{{0,2}} (?P<name>{_NAME}) ["']? \]? [ \t]*
      (?: :[ \t]+ &?(?:str|[sS]tring|bytes) [ \t]* (?==) )?
      (?: := | => | (?P<append>\+=) | =(?!=) | :(?![:/]) ) [ \t]* (?: (?:Bearer|Basic)[ ]+ )?
    """,
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""
      [bfru]{0,2} (?P<quote>(?P<triple>"{3}|'{3})|["'`])
      (?P<string> (?: (?!(?P=quote))[^\\\n] | \\. | (?(triple)\\?\n|(?!)) )*+ ) (?P=quote)
    | [|>][+-]? \r?\n (?=(?P<indent>[ ]+))
      # A block stops before a line that opens another, so no line is read once per level.
      (?P<block> (?: \n? (?P=indent) (?!.*[|>][+-]?\r?\n) .* )++ )
    | \$\{? (?P<variable>[A-Za-z_]\w*) \}?
    | (?P<bare>[^\s,;&"'`()<>{}\[\]]+) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\.\.|\|\|)\s*|[ \t]+\.[ \t]+|(?=\$)|(?<=})(?=[\w-])"""
)
_URL_PASSWORD = re.compile(r"""://[^\s/@:"']*:(?P<password>[^\s/@"'?#]+)@""")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_]\w*)\}|\$([A-Za-z_]\w*)")


@dataclass(frozen=True)
class Literal:
    """A literal's start offset and source text, excluding quotes."""

    start: int
    text: str
    quoted: bool


@dataclass
class Assignment:
    """An assigned name, the literals in its value and the earlier assignments it references."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)


def lex(text: str) -> list[Assignment]:
    """Return the assignments in `text` in order; `uses` holds indices into the returned list.

    A name resolves to its most recent assignment. URL passwords are appended last, under the
    name `url_password`. Runs in time linear in the length of the text.
    """
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    position = 0
    while target := _TARGET.search(text, position):
        assignment = Assignment(target["name"] or target["macro"] or target["element"])
        references = [assignment.name] if target["append"] else []
        position = target.end()
        for term in _iter_terms(text, position):
            names, literal = _read_term(term, symbol_table)
            references += names
            assignment.literals += [literal] if literal else []
            # Resume inside strings, which may contain nested assignments (e.g. connection strings).
            position = (
                term.start(group) if (group := _string_group(term)) else term.end()
            )
        assignment.uses = [
            symbol_table[name] for name in references if name in symbol_table
        ]
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return [*assignments, *_find_url_passwords(text, symbol_table)]


def _find_url_passwords(
    text: str, symbol_table: dict[str, int]
) -> Iterator[Assignment]:
    for url_match in _URL_PASSWORD.finditer(text):
        names, literal = _read_string(url_match, "password")
        uses = [symbol_table[name] for name in names if name in symbol_table]
        yield Assignment("url_password", [literal] if literal else [], uses)


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    """Yield the terms of the value at `position`, stopping at a call or the next assignment."""
    while (term := _TERM.match(text, position)) and not term["call"]:
        next_target = _TARGET.match(text, position) if term["bare"] else None
        if (
            next_target
            and next_target.end() > term.end()
            and not term["bare"].endswith("=")
        ):
            return
        yield term
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            return
        position = concat_match.end()


def _read_term(
    term: re.Match, symbol_table: dict[str, int]
) -> tuple[list[str], Literal | None]:
    """Return the names a term references and its literal, if any."""
    if term["variable"]:
        return [term["variable"]], None
    if term["bare"]:
        names = term["bare"].split("+")
        if all(name in symbol_table for name in names):
            return names, None
        return [], Literal(term.start("bare"), term["bare"], quoted=False)
    return _read_string(term, _string_group(term))


def _string_group(term: re.Match) -> str | None:
    """Return the capture group name for a string or block's text, or None for other terms."""
    return "string" if term["quote"] else "block" if term["block"] else None


def _read_string(match: re.Match, group: str) -> tuple[list[str], Literal | None]:
    names = [braced or plain for braced, plain in _INTERPOLATION.findall(match[group])]
    if not _INTERPOLATION.sub("", match[group]).strip():
        return names, None
    return names, Literal(match.start(group), match[group], quoted=True)
