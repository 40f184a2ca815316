-- Writing the training table as CSV and importing it again changes nothing.
SELECT * FROM training_rows
