-- Directory as upload-ready text cells.
SELECT CAST(seq AS VARCHAR) AS seq, coalesce(nullif(email, 'nan'), '') AS email,
       coalesce(nullif(userid, 'nan'), '') AS userid, coalesce(nullif(status, 'nan'), '') AS status
FROM directory_users
