SELECT * FROM epochs
