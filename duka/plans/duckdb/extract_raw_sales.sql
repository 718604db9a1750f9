-- with: listed
SELECT * FROM listed
