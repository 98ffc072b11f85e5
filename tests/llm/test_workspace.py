from shelfmark.llm import workspace
from shelfmark.streaming.runner import session_settings

RELEASE_SHUFFLES_SETTING = workspace._SHUFFLE_CLEANUP_KEY


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    contexts = [workspace._shuffle_cleanup(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        assert spark.conf.get(RELEASE_SHUFFLES_SETTING) == "true"
        context.__exit__(None, None, None)
    assert spark.conf.get(RELEASE_SHUFFLES_SETTING, None) is None


def test_shuffle_cleanup_respects_explicit_session_config(spark):
    with session_settings(
        spark, {RELEASE_SHUFFLES_SETTING: "false"}
    ), workspace._shuffle_cleanup(spark):
        assert spark.conf.get(RELEASE_SHUFFLES_SETTING) == "false"
