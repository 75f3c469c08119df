"""Questions for the target's bank, the quiz audit, and questions from groups and banks."""

from small_corpus import rows
from coursemill.sources.api import union_questions

QUESTIONS = [
    ("p", "q1", 0, "multiple_choice_question", "One?", 1.0), ("p", "q1", 1, "text_only_question", "Read this", 0.0),
    ("p", "q1", 2, "essay_question", "Write", 5.0), ("p", "q1", 3, "calculated_question", "x + 1", 2.0),
    ("p", "q2", 0, "true_false_question", "True?", 1.0), ("p", "q2", 1, "multiple_answers_question", None, 1.0),
    ("p", "q2", 2, "multiple_choice_question", "None right?", 1.0), ("p", "q2", 3, "hot_spot_question", "", None),
    ("p", "q3", 0, "text_only_question", "Only text", 0.0), ("p", "q5", 0, None, "Of no known type", 1.0),
]
ANSWERS = [("p", "q1", 0, 1, "b", 100.0), ("p", "q1", 0, 0, "a", 0.0), ("p", "q1", 0, 2, "a", 0.0),
           ("p", "q2", 0, 0, "True", 100.0), ("p", "q2", 0, 1, "False", 100.0), ("p", "q2", 1, 0, None, 100.0), ("p", "q2", 1, 1, "y", 100.0),
           ("p", "q2", 2, 0, "n", 0.0)]


def tables(spark):
    return (spark.createDataFrame(QUESTIONS, "package_id string, quiz_id string, question_pos int, question_type string, prompt string, points_possible double"),
            spark.createDataFrame(ANSWERS, "package_id string, quiz_id string, question_pos int, answer_pos int, text string, weight double"))


def test_questions_of_groups_and_banks(spark):
    question = "id long, question_name string, question_type string, points_possible double, position int, answers array<string>"
    direct = spark.createDataFrame([(1, "Q", "essay_question", 1.0, 1, [], 7)], question + ", quiz_id long")
    inside = [(4, "B", "essay_question", 1.0, 2, []), (3, None, "odd", 2.0, 1, ["x"]), (3, None, "odd", 2.0, 1, ["x"])]
    groups = spark.createDataFrame([(10, 7, 1, 5.0, inside), (10, 7, 1, 5.0, inside), (11, 8, 2, None, inside[:1]), (12, 8, 1, 1.0, None)],
                                   f"id long, quiz_id long, pick_count int, question_points double, questions array<struct<{question.replace(' ', ':').replace(',:', ',')}>>")
    banks = groups.filter("id = 10").select("id", "questions")
    assert rows(union_questions(direct, groups, banks), "source", "container_id", "id", "quiz_id", "question_pos", "title", "points_possible",
                "pick_count") == [
        ("bank", 10, 3, None, 0, "Question", 2.0, None), ("bank", 10, 4, None, 1, "B", 1.0, None), ("direct", None, 1, 7, 0, "Q", 1.0, None),
        ("group", 10, 3, 7, 0, "Question", 5.0, 1), ("group", 10, 4, 7, 1, "B", 5.0, 1), ("group", 11, 4, 8, 0, "B", 1.0, 2)]
    assert union_questions(direct).count() == 1
