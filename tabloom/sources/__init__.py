"""Table loaders, text-file readers and writers, and file-digest checks."""
