SELECT * FROM table_samples
