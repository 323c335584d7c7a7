"""Text cleaning. Whitespace always means Unicode whitespace, which Spark's `trim` does not cover."""

WHITESPACE = r"\p{IsWhite_Space}"

# Placeholder for a missing name or term.
DASH = "'—'"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return rf"regexp_replace({text}, r'^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z', '')"


def normalize_name(text: str) -> str:
    """Lowercase, trim and collapse whitespace. An empty string becomes null; a whitespace-only string becomes ''."""
    return f"lower(trim(regexp_replace(nullif({text}, ''), r'{WHITESPACE}++', ' ')))"


def words(text: str) -> str:
    """Return the lowercased alphanumeric tokens, separated by single spaces."""
    return rf"lower(trim(regexp_replace({text}, r'[^\p{{L}}\p{{Nd}}]++', ' ')))"


def has_phrase(text: str, phrase: str) -> str:
    """Check whether the text contains the phrase on word boundaries. Both must be normalised with `words`."""
    return f"contains(concat(' ', {text}, ' '), concat(' ', {phrase}, ' '))"


def title_case(text: str) -> str:
    """Capitalise after every non-letter (`Drug-Induced`), whereas `initcap` only does so after a space."""
    segments = rf"regexp_extract_all({text}, r'\p{{L}}++|\P{{L}}++', 0)"
    return rf"array_join(transform({segments}, run -> IF(run RLIKE r'^\p{{L}}', initcap(run), run)), '')"


def extract_label_name(label: str) -> str:
    """Extract the name before the first parenthesis, e.g. `Xanax` from `Xanax (alprazolam)`."""
    return strip(f"split_part({label}, '(', 1)")


def extract_label_class(label: str) -> str:
    """Extract the text between the first `(` and the next `(` or the end, dropping any `)`; '' if there is no `(`."""
    return strip(f"replace(split_part({label}, '(', 2), ')', '')")


def extract_label_generic(label: str) -> str:
    """Extract the first parenthesised text as a lowercase search term; null if there is none."""
    generic_name = f"split_part(split_part({label}, '(', 2), ')', 1)"
    return f"nullif(lower({strip(generic_name)}), '')"
