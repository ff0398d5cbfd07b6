"""Incremental ingestion with Structured Streaming.

* ``sales``: cleaned sale lines, each (file, line) kept once;
* ``daily``: continuously maintained daily demand accepting lines up to 35
  days late, with the late lines counted on the side;
* ``uploads``: lines of export files stored as they land; files that gained some
  are parsed anew when published, with header report and line quarantine.

How the rows are divided into arrivals, and in which order they come, changes no result.
Progress lives in checkpoint folders; restarting a query with the same checkpoint resumes where
it stopped.
"""
