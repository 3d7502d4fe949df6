"""SQL text rendered for database-side searches (no database is contacted)."""

from tillroll.sources.jdbc import any_pair_query, like_term_literal, pair_predicate, qualified


def test_quotes_are_escaped():
    # A made-up term holding a quote and an injection attempt.
    assert like_term_literal("d'agua") == "'%d''agua%'"
    pred = pair_predicate("x'); DROP TABLE t; --", "loja")
    assert "''); DROP TABLE t; --" in pred and pred.count("'") % 2 == 0


def test_escape_character_is_doubled_and_declared():
    assert like_term_literal("50!") == "'%50!!%'"
    assert "ESCAPE '!'" in pair_predicate("a", "b")


def test_identifiers_are_quoted():
    assert qualified("purchases", "dev") == '"dev"."purchases"'
    assert qualified('we"ird') == '"we""ird"'


def test_any_pair_query_ors_all_pairs():
    sql = any_pair_query('"purchases"', [("leite", "mercado"), ("arroz", "vista")])
    assert sql.startswith("(SELECT ") and sql.endswith(") t")
    assert sql.count(" OR ") == 1 and '"DS_ITEM"' in sql and '"PURCHASED_AT"' in sql
