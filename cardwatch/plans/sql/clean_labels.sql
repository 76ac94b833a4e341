SELECT * FROM clean_labels
