-- Activity codes starting with '471' (term '47.1' without punctuation).
SELECT codigo, descricao FROM cnaes WHERE starts_with(codigo, '471')
