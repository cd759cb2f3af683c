"""DataFrame-to-DataFrame operators on posts, counts, alerts and monitoring samples."""
