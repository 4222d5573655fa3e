SELECT * FROM validated_epochs
