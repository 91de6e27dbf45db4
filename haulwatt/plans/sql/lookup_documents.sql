-- The lookup files, with a null document where the text is not JSON.
SELECT *, try_cast(file_text AS JSON) AS document FROM mapping_files
