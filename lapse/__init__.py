"""lapse: student churn and reactivation analytics on Spark.

Loads tutoring-platform exports (bookings, lessons, tutor-student
relationships, the subject tree), turns each student's completed lessons into
churn and reactivation events, and summarises them by month, subject, tutor
and tenure, with keyed upserts, full rebuilds, streaming refresh and data
quality checks.  Everything is a DataFrame function; :mod:`lapse.jobs` holds
ready-to-run jobs over a folder of exports.
"""
