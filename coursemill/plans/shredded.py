"""All source tables shredded from a corpus of packages, built once per plan.

``Shredded`` wires the extractors together: manifests → resources, modules and
items; members → pages, assignments, quizzes, questions, discussions, links and
decks; orphans → recovered pages; everything → one ``issues`` table. Each
property is a lazily built DataFrame, so a job that needs only resources never
plans the page shredders. Each parser's output is written once to the checkpoint
folder, because both its table and its issues read it: the Python parsers run
once per member, never twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators import content as C
from coursemill.operators import manifest as M
from coursemill.operators.assets import item_refs
from coursemill.operators.curriculum import (assemble_course_docs, build_course_records,
                                             build_curriculum_items, content_lookup, count_content)
from coursemill.operators.issues import union_issues
from coursemill.session import materialize


class Shredded:
    def __init__(self, corpus):
        self.corpus = corpus

    @property
    def pf(self) -> DataFrame:
        return self.corpus.package_files

    @cached_property
    def members(self) -> DataFrame:
        """What the content parsers read: the landed members, or a written copy of those that matter to them."""
        return self.pf

    def read_members_once(self, write: Callable[[DataFrame], DataFrame]) -> None:
        """Let all content parsers read one table that ``write`` stores. Worthwhile for plans that run most of them."""
        self.members = write(C.readable_members(self.pf, self.resources))

    # -- manifests -------------------------------------------------------------
    @cached_property
    def courses(self):
        return M.extract_courses(self.corpus.manifests)

    @cached_property
    def resources(self):
        return materialize(M.extract_resources(self.corpus.manifests, self.corpus.files))

    @cached_property
    def modules(self):
        return M.extract_modules(self.corpus.manifests)

    @cached_property
    def items(self):
        return M.extract_items(self.corpus.manifests)

    @cached_property
    def typed_items(self):
        return M.type_items(self.items, self.resources)

    @cached_property
    def missing(self):
        return M.find_missing_files(self.corpus.manifests, self.corpus.files)

    @cached_property
    def orphans(self):
        return M.find_orphan_files(self.corpus.manifests, self.corpus.files)

    @cached_property
    def validation(self):
        return M.validate_packages(self.corpus.packages, self.pf, self.corpus.manifests, self.corpus.files)

    # -- content -----------------------------------------------------------------
    @cached_property
    def xml_parsed(self):
        return materialize(C.parse_xml_pages(self.members))

    @cached_property
    def html_parsed(self):
        return materialize(C.parse_html_pages(self.members))

    @cached_property
    def xml_pages(self):
        return C.extract_xml_pages(self.xml_parsed)

    @cached_property
    def html_pages(self):
        return C.extract_html_pages(self.html_parsed)

    @cached_property
    def assignments_parsed(self):
        return materialize(C.parse_assignments(self.members))

    @cached_property
    def assignments(self):
        return C.extract_assignments(self.assignments_parsed)

    @cached_property
    def quizzes_parsed(self):
        return materialize(C.parse_quizzes(self.members))

    @cached_property
    def quizzes(self):
        return C.extract_quizzes(self.quizzes_parsed)

    @cached_property
    def questions_parsed(self):
        return C.parse_questions(self.members, self.quizzes)

    @cached_property
    def question_rows(self):
        return materialize(C.question_rows(self.questions_parsed))

    @cached_property
    def questions(self):
        return C.extract_questions(self.question_rows)

    @cached_property
    def answers(self):
        return C.extract_answers(self.question_rows)

    @cached_property
    def discussions_parsed(self):
        return materialize(C.parse_discussions(self.members, self.resources))

    @cached_property
    def discussions(self):
        return C.extract_discussions(self.discussions_parsed)

    @cached_property
    def weblinks_parsed(self):
        return materialize(C.parse_weblinks(self.members, self.resources))

    @cached_property
    def weblinks(self):
        return C.extract_weblinks(self.weblinks_parsed)

    @cached_property
    def decks_parsed(self):
        return materialize(C.parse_decks(self.members, self.resources))

    @cached_property
    def slides(self):
        return C.extract_slide_decks(self.decks_parsed)

    @cached_property
    def deck_pages(self):
        return C.deck_pages(self.decks_parsed)

    @cached_property
    def recovered(self):
        return C.recover_orphan_pages(self.members, self.orphans)

    @cached_property
    def rekeyed(self):
        wiki = self.xml_pages.select("package_id", "identifier").unionByName(
            self.html_pages.select("package_id", "identifier"))
        return C.rekey_pages(wiki, self.resources)

    @cached_property
    def pages(self):
        return materialize(C.union_pages(self.xml_pages, self.html_pages, self.deck_pages, self.recovered, self.rekeyed))

    @cached_property
    def question_counts(self):
        return (self.questions.groupBy("package_id", F.col("quiz_id").alias("identifier"))
                .agg(F.count(F.lit(1)).alias("n_questions")))

    @cached_property
    def counts(self):
        return count_content(self.courses, self.modules, self.pages, self.assignments, self.quizzes,
                             self.questions, self.resources)

    # -- curriculum ----------------------------------------------------------------
    @cached_property
    def headers(self):
        return build_course_records(self.courses, self.corpus.packages)

    @cached_property
    def lookup(self):
        return content_lookup(self.pages, self.assignments, self.quizzes, self.discussions,
                              self.weblinks, self.question_counts)

    @cached_property
    def curriculum_items(self):
        return materialize(build_curriculum_items(self.typed_items, self.lookup))

    @cached_property
    def item_refs(self):
        """Asset references in the items' HTML, read by every step of re-hosting."""
        return materialize(item_refs(self.curriculum_items))

    def course_docs(self, attachments: DataFrame | None = None, programs: DataFrame | None = None):
        return assemble_course_docs(self.headers, self.modules, self.curriculum_items, attachments,
                                    programs, self.corpus.packages)

    # -- issues ----------------------------------------------------------------------
    @cached_property
    def issues(self) -> DataFrame:
        """Every issue the shredding and validation stages raise, per package."""
        return union_issues(
            M.validation_issues(self.validation),
            M.manifest_issues(self.corpus.manifests),
            M.module_issues(self.corpus.manifests),
            M.missing_file_issues(self.missing),
            M.orphan_issues(self.orphans),
            C.xml_page_issues(self.xml_parsed),
            C.html_page_issues(self.html_parsed),
            C.assignment_issues(self.assignments_parsed),
            C.quiz_issues(self.quizzes_parsed),
            C.question_issues(self.questions_parsed),
            C.link_issues(self.discussions_parsed, "Discussion"),
            C.link_issues(self.weblinks_parsed, "Web link"),
            C.deck_issues(self.decks_parsed))
