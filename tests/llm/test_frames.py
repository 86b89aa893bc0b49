from periapsis.llm.frames import Workspace, select_top_words


def test_top_words_limit_applies_per_group_without_splitting_ties(spark):
    counts_df = spark.sql(
        """VALUES ('x', 'a', 5), ('x', 'a', 5), ('x', 'b', 7), ('x', 'c', 7), ('y', 'b', 1), ('y', 'd', 2)
        AS uses(lang, word, uses)"""
    )
    with Workspace(spark) as workspace:
        assert sorted(select_top_words(counts_df, 2, workspace, "lang").collect()) == [
            ("x", "a", 10),
            ("y", "b", 1),
            ("y", "d", 2),
        ]
        assert sorted(select_top_words(counts_df, 2, workspace).collect()) == [
            ("a", 10),
            ("b", 8),
        ]
        assert select_top_words(counts_df, 0, workspace).isEmpty()
